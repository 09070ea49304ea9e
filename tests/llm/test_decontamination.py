import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from spokelake.llm import phrase_index, tables
from spokelake.llm.decontamination import find_passages, measure_contamination
from spokelake.llm.phrase_index import PhraseIndex
from tests.comparing import collect_rows
from tests.llm import plain
from tests.llm.corpus import BENCHMARK_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, table


def generate_repetitive_text(rng, max_words):
    """Generate text from a tiny vocabulary so phrases often repeat, overlap and span documents."""
    vocabulary = ["a", "A,", "b", "c-d", "é", "É", "7"]
    return " ".join(rng.choices(vocabulary, k=rng.randint(0, max_words)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    short_texts = [generate_repetitive_text(rng, 30) for _ in range(200)]
    return dict(
        enumerate(
            [*short_texts, *EDGE_CASE_TEXTS, generate_repetitive_text(rng, 30_000)]
        )
    )


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory):
    index_path = str(tmp_path_factory.mktemp("phrases") / "index")
    PhraseIndex.build(table(spark, texts.items()).repartition(3), index_path)
    return PhraseIndex(spark, index_path)


@pytest.fixture(params=["in place", "by shuffle", "without any broadcast"])
def each_plan(request, monkeypatch):
    if request.param != "in place":
        monkeypatch.setattr(phrase_index, "BROADCAST_BYTES", 0)
    if request.param == "without any broadcast":
        monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)


@pytest.mark.usefixtures("each_plan")
def test_contamination_matches_reference(spark, index, texts):
    rng = random.Random(2)
    items = [(i % 12, generate_repetitive_text(rng, 12)) for i in range(15)]
    items += [(None, "b b"), (20, "a unseen a"), *enumerate(EDGE_CASE_TEXTS, 100)]
    result_df = measure_contamination(
        index, table(spark, items * 2, BENCHMARK_SCHEMA), window_words=5
    )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == plain.contamination(texts, items, 5)


@pytest.mark.usefixtures("each_plan")
@pytest.mark.parametrize(("slop", "block_size"), [(0, 2), (1, 100), (3, 100)])
def test_proximity_search_matches_reference(spark, index, texts, slop, block_size):
    phrases = {"x": "a b é 7", "y": "b b b", "z": "7", "w": "d É c"}
    rows = [(item_id, phrase.split()) for item_id, phrase in phrases.items()]
    queries_df = spark.createDataFrame(rows, "item_id string, terms array<string>")
    spans_df = index.search(queries_df, slop, block_size).join(
        index.documents(), ["segment", "ordinal"]
    )

    covered, counts = defaultdict(set), Counter()
    for span in spans_df.collect():
        covered[span.doc_id, span.item_id].update(range(span.first_word, span.end_word))
        counts.update(matches=span.n_matches, exact=span.n_exact)
    for doc_id, text in texts.items():
        for item_id, terms in rows:
            matches = list(
                plain.proximity_matches(plain.tokenize_for_index(text), terms, slop)
            )
            assert covered[doc_id, item_id] == {
                pos for match in matches for pos in range(*match)
            }
            n_exact = sum(end - start == len(terms) for start, end in matches)
            counts.subtract(matches=len(matches), exact=n_exact)
    assert set(counts.values()) == {0}


def test_passage_with_inserted_word_matches_only_with_slop(spark, tmp_path):
    docs_df = table(
        spark, [(1, "so one two, well, three four"), (2, "one two"), (3, "three four")]
    )
    index = PhraseIndex.build(docs_df.coalesce(1), str(tmp_path / "index"))
    benchmark_df = table(spark, [(9, "One two three four?")], BENCHMARK_SCHEMA)
    assert collect_rows(find_passages(index, benchmark_df)) == []
    assert collect_rows(find_passages(index, benchmark_df, slop=1)) == [
        (1, "9", 1, 6, 1, 0)
    ]


def test_segments_stay_intact_when_file_is_split_across_tasks(
    spark, configure, tmp_path
):
    rng = random.Random(3)
    texts = {doc_id: rng.randbytes(300_000).hex(" ", 3) for doc_id in range(24)}
    index = PhraseIndex.build(
        table(spark, texts.items()).coalesce(1), str(tmp_path / "index")
    )
    [file] = (tmp_path / "index").glob("*.parquet")
    assert pq.read_metadata(file).num_row_groups > 1
    configure({"spark.sql.files.maxPartitionBytes": "2m"})
    suffixes_df = table(
        spark,
        [(doc_id, text[-69:]) for doc_id, text in texts.items()],
        BENCHMARK_SCHEMA,
    )
    actual = collect_by_id(
        measure_contamination(index, suffixes_df), "n_hit", "item_ids"
    )
    assert actual == {doc_id: (10, [str(doc_id)]) for doc_id in texts}
