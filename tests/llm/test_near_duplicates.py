import random

import pyarrow as pa
import pytest

from spokelake.llm import shingles, tables
from spokelake.llm.chosen_path import ChosenPath
from spokelake.llm.components import find_connected_components
from spokelake.llm.near_duplicates import find_near_duplicates, deduplicate_by_group
from spokelake.sources.scratch import Scratch
from tests.comparing import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, table, words


def generate_near_duplicates(seed, n_groups, group_size):
    """Generate groups of texts by small edits, giving similarities above and below 0.8."""
    rng, texts = random.Random(seed), []
    for _ in range(n_groups):
        group = [words(rng, rng.randint(40, 120))]
        while len(group) < group_size:
            variant = list(rng.choice(group))
            for _ in range(rng.randint(0, 3)):
                variant[rng.randrange(len(variant))] = words(rng, 1)[0]
            group.append(variant)
        texts += [" ".join(tokens) for tokens in group]
    rng.shuffle(texts)
    return texts


def make_sketch_df(spark, texts, components):
    sketches = pa.Table.from_struct_array(shingles.compute_sketches(pa.array(texts), 1))
    sketches = sketches.append_column("set_id", [range(len(texts))])
    return spark.createDataFrame(sketches.append_column("component", [components]))


@pytest.mark.parametrize(("leaf_size", "broadcast_rows"), [(256, 250_000), (3, 0)])
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, leaf_size, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    short_texts = ["a b", "A\tB ", "a b c", "É", "é"]
    texts = dict(
        enumerate(
            generate_near_duplicates(1, 30, 5)
            + generate_near_duplicates(2, 1, 150)
            + EDGE_CASE_TEXTS * 2
            + short_texts,
            -9,
        )
    )
    search = ChosenPath(0.8, leaf_size=leaf_size)
    groups_df = find_near_duplicates(table(spark, texts.items()), 4, search)
    assert collect_by_id(
        groups_df, "n_shingles", "component_id"
    ) == plain.near_duplicate_groups(texts, 4)


def test_links_pairs_at_threshold_but_not_below(spark):
    length_pairs = [(100, 80), (100, 79), (50_000, 40_000), (50_000, 39_999)]
    texts = [
        " ".join(f"w{pair_id}x{i}" for i in range(length + 4))
        for pair_id, lengths in enumerate(length_pairs)
        for length in lengths
    ]
    actual = collect_by_id(
        find_near_duplicates(table(spark, enumerate(texts))), "component_id"
    )
    assert actual == dict(enumerate([0, 0, 2, 3, 4, 4, 6, 7]))


def test_chosen_path_meets_target_recall_at_threshold(spark):
    n_pairs = 3_000
    texts = [
        " ".join(f"{pair_id}x{i}" for i in range(size))
        for pair_id in range(n_pairs)
        for size in (40, 50)
    ]
    with Scratch(spark, "test") as scratch:
        pairs_df = ChosenPath(0.8).all_pairs(
            make_sketch_df(spark, texts, range(2 * n_pairs)), scratch
        )
        assert pairs_df.filter("other = one + 1").count() >= 0.999 * n_pairs


def test_unsplittable_node_is_compared_exhaustively(spark):
    components = [0] * 20 + list(range(1, 11))
    with Scratch(spark, "test") as scratch:
        sketches_df = make_sketch_df(spark, ["a b c"] * 30, components)
        actual = collect_rows(
            ChosenPath(1.0, leaf_size=3).all_pairs(sketches_df, scratch)
        )
    assert actual == [
        (left, right) for left in range(30) for right in range(max(left + 1, 20), 30)
    ]


def test_large_group_generates_few_candidate_pairs_per_document(spark):
    common_text = " ".join(words(random.Random(1), 100))
    texts = [f"{common_text} own{i}" for i in range(3_000)]
    with Scratch(spark, "test") as scratch:
        pairs_df = ChosenPath(0.8).likeliest_pairs(
            make_sketch_df(spark, texts, range(3_000)), scratch
        )
        assert pairs_df.count() < 15 * len(texts)
        assert (
            find_connected_components(pairs_df, scratch).filter("component = 0").count()
            == len(texts) - 1
        )
        assert (
            ChosenPath(0.8)
            .all_pairs(make_sketch_df(spark, texts, [0] * 3_000), scratch)
            .isEmpty()
        )


def test_connected_components_of_long_path_and_star_with_max_id_hub(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
    ]
    with Scratch(spark, "test") as scratch:
        components_df = find_connected_components(
            spark.createDataFrame(edges, "one long, other long"), scratch
        )
        expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
            [*range(501, 600), 999], 500
        )
        assert collect_by_id(components_df, "component", key="node") == expected


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (3, "b"),
        (None, "a"),
        (None, "c"),
        (8, None),
        (8, None),
    ]
    docs_df = table(spark, rows).drop("lang")
    groups_df = find_near_duplicates(docs_df)
    assert collect_rows(
        groups_df.select("doc_id", "component_id", "kept")
    ) == sort_rows(
        [(5, 5, True), (5, 5, True), (5, 3, False), (3, 3, True), (None, 5, False)]
        + [(None, None, True), (8, 8, True), (8, 8, True)]
    )
    expected = [(None, "c"), (3, "b"), (5, "a"), (8, None), (8, None)]
    assert collect_rows(deduplicate_by_group(docs_df, groups_df)) == expected
