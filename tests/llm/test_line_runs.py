import random

import pytest

from spokelake.llm import tables
from spokelake.llm.line_runs import find_repeated_runs, remove_runs
from spokelake.llm.suffix_array import (
    compute_lcp,
    find_longest_previous_factors,
    sort_suffixes,
)
from spokelake.sources.scratch import Scratch
from tests.comparing import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, table


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(1)
    random_seqs = [rng.choices([0, 1, 1, 5], k=rng.randint(1, 30)) for _ in range(40)]
    return dict(
        enumerate(
            random_seqs + random_seqs[:9] + [[1] * 33, [1] * 16, [9], [0, 1] * 12]
        )
    )


@pytest.fixture(scope="module")
def stored(spark, sequences):
    return spark.createDataFrame(
        sequences.items(), "sequence long, symbols array<long>"
    )


def test_suffix_array_and_lcp_match_reference(spark, sequences, stored):
    with Scratch(spark, "test") as scratch:
        suffix_array_df, n_suffixes = sort_suffixes(stored, scratch)
        rows = collect_rows(compute_lcp(suffix_array_df, stored))
    suffixes = [sequences[seq_id][offset:] for _, seq_id, offset, _ in rows]
    assert [row[0] for row in rows] == list(range(n_suffixes))
    assert suffixes == sorted(
        seq[i:] for seq in sequences.values() for i in range(len(seq))
    )
    assert [row[3] for row in rows] == [
        0,
        *map(plain.shared_length, suffixes, suffixes[1:]),
    ]


@pytest.mark.parametrize(("block_size", "broadcast_rows"), [(1024, 250_000), (5, 0)])
def test_longest_previous_factors_match_reference(
    spark, configure, monkeypatch, sequences, stored, block_size, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": str(bool(broadcast_rows))}
    )
    with Scratch(spark, "test") as scratch:
        factors = collect_rows(
            find_longest_previous_factors(stored, scratch, block_size)
        )
    assert {row[:2]: row[2] for row in factors} == plain.find_longest_previous_matches(
        sequences
    )
    for seq_id, offset, length, source_id, start in factors:
        assert (source_id, start) < (seq_id, offset)
        assert (
            sequences[source_id][start : start + length]
            == sequences[seq_id][offset : offset + length]
        )


def test_repeated_run_removal_matches_reference(spark):
    rng = random.Random(1)
    lines = ["", " ", "ab", "ab\r", "cd", "é", "a longer line"]
    texts = [
        "\n".join(rng.choices([*lines, f"only in {i}"], k=rng.randrange(12)))
        for i in range(150)
    ]
    texts = dict(enumerate(texts + EDGE_CASE_TEXTS * 2, -20))
    docs_df = table(spark, reversed(texts.items()))
    cleaned_df = remove_runs(docs_df, find_repeated_runs(docs_df, min_chars=8))
    assert collect_by_id(cleaned_df, "text") == plain.remove_repeated_spans(texts, 8)


def test_reports_maximal_run_with_source_and_keeps_isolated_short_line(spark):
    passage = "a line that is long enough to count all by itself\n\nYes."
    rows = [(1, f"first\n{passage}")] * 2 + [
        (2, f"{passage}\nsecond\nYes."),
        (None, passage),
    ]
    docs_df = table(spark, rows).drop("lang")
    runs_df = find_repeated_runs(docs_df)
    assert collect_rows(runs_df.filter("doc_id = 2").drop("digest")) == [
        (2, 0, 2, 53, 1, 1)
    ]
    expected = [(*rows[0], 0), (*rows[0], 0), (2, "second\nYes.", 3), (None, "", 3)]
    assert collect_rows(remove_runs(docs_df, runs_df)) == sort_rows(expected)


def test_long_text_of_identical_lines_deduplicates_to_one_line(spark):
    docs_df = table(spark, [(1, "\n".join(["again"] * 20_000))])
    assert collect_by_id(remove_runs(docs_df, find_repeated_runs(docs_df)), "text") == {
        1: "again"
    }


def test_long_text_with_many_short_repeats_avoids_quadratic_runtime(spark):
    lines = random.Random(1).choices(["heads", "tails"], k=200_000)
    seen, removed_indices = set(), set()
    for start, run in enumerate(plain.word_ngrams(lines, 8)):
        removed_indices.update(range(start, start + 8) if run in seen else ())
        seen.add(run)
    docs_df = table(spark, [(1, "\n".join(lines))])
    [row] = remove_runs(docs_df, find_repeated_runs(docs_df, min_chars=40)).collect()
    assert row.text.split("\n") == [
        line for i, line in enumerate(lines) if i not in removed_indices
    ]
