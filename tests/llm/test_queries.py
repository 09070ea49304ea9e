"""Tests for the built-in corpus queries and pipeline on sample, edge-case and empty data."""

import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnotnull, when
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from spokelake.llm import queries
from spokelake.llm.__main__ import main
from spokelake.llm.queries import QUERIES
from tests.comparing import sort_rows, collect_rows
from tests.llm import corpus, plain
from tests.llm.corpus import EDGE_CASE_TEXTS, arrow_table, collect_by_id, prose
from tests.llm.test_token_files import reference_token_ids

SCHEMAS = {
    "documents": corpus.DOCUMENTS_SCHEMA,
    "labels": corpus.LABELS_SCHEMA,
    "pages": corpus.PAGES_SCHEMA,
    "benchmark": corpus.BENCHMARK_SCHEMA,
}
CONFLICTING_COLUMNS = "digest kept label count score n_words n_lines_removed removed _result _finding _lines"


def write_tables(output_dir, extra_columns=(), **rows):
    for name, schema in SCHEMAS.items():
        table = arrow_table(rows.get(name, []), schema)
        for column_name in extra_columns:
            table = table.append_column(column_name, pa.repeat("mine", len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def column(data_dir, table_name, column_name):
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


def run_reference_sql(data_dir, query_name):
    with duckdb.connect(config={"threads": 2}) as conn:
        for table_name in SCHEMAS:
            conn.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
        return sort_rows(conn.sql(queries.get_query_sql(query_name)).fetchall())


@pytest.fixture(scope="module")
def odd_rows():
    text = prose(random.Random(1), 60)
    duplicate_and_null_id_rows = [
        (20, text),
        (20, text),
        (20, "other"),
        (None, text),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *duplicate_and_null_id_rows]


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory, odd_rows):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        CONFLICTING_COLUMNS.split(),
        documents=[(*row, ["aa", None][i % 2]) for i, row in enumerate(odd_rows)],
        labels=[(20, 1, 1), (20, 0, 0), (5, None, 0), (None, 1, None)],
        pages=[(doc_id, text, text) for doc_id, text in odd_rows],
        benchmark=odd_rows[:6] * 2,
    )


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("none"))


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_result_per_edge_case_row(spark, odd_tables, odd_rows, query):
    ids = [row[0] for row in query(spark, odd_tables).collect()]
    assert Counter(ids) == Counter(doc_id for doc_id, _ in odd_rows)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [*range(len(EDGE_CASE_TEXTS)), 20, None]),
        ("line_dedup", [None]),
        ("near_dedup", [20, None]),
        ("decontamination", [3, 5]),
    ],
)
def test_stage_filters_edge_case_rows_and_preserves_schema(
    spark, odd_tables, name, dropped
):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_tables)
    assert filtered_df.dtypes == docs.dtypes
    before = Counter(docs.collect())
    after = Counter(filtered_df.collect())
    assert after <= before
    assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
        dropped
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: prose(rng, 200) for doc_id in range(120)}
    benchmark_text = prose(rng, 15)
    unique_text = prose(rng, 60)
    dirty = {
        200: "too short",
        201: prose(rng, 100).upper(),
        202: clean[0],
        203: clean[1].replace("\n", " "),
        204: f"{prose(rng, 60)} {benchmark_text}",
        205: f"{unique_text}\n{clean[2]}",
    }
    data_dir = write_tables(
        tmp_path,
        documents=(clean | dirty).items(),
        labels=[(201, 0), *((doc_id, 1) for doc_id in clean)],
        benchmark=[(1, benchmark_text)],
    )
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = {
        key: tokenizer.encode(text)
        for key, text in (clean | {205: unique_text}).items()
    }
    assert collect_by_id(corpus_pipeline.run(spark, data_dir), "token_ids") == expected


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "bar"),
    [
        (queries.language_mixtures, "documents", "lang", "lang_pred", 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.93),
    ],
)
def test_models_are_accurate_on_held_out_rows(
    spark, medium_sample, query, table, truth, guess, bar
):
    y_pred = collect_by_id(query(spark, medium_sample).filter("held_out"), guess)
    ids = column(medium_sample, "documents", "doc_id")
    assert y_pred.keys() == {
        key for key in ids if zlib.crc32(str(key).encode()) % 4 == 2
    }
    y_true = column(medium_sample, table, truth)
    assert (
        np.mean([y_true[key] == y_pred[key] for key in y_true.keys() & y_pred.keys()])
        >= bar
    )


@pytest.mark.parametrize("query", [queries.language_mixtures, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path_factory, query):
    def get_predictions(corrupt_labels):
        rng, docs, labels = random.Random(1), [], []
        for key in range(80):
            is_corrupt = corrupt_labels and zlib.crc32(str(key).encode()) % 4 == 2
            docs.append(
                (
                    key,
                    prose(rng, 20) + " blorf" * (key % 2),
                    "zz" if is_corrupt else "aa",
                )
            )
            labels.append((key, None, key % 2 ^ is_corrupt))
        data_dir = write_tables(
            tmp_path_factory.mktemp("fold"), documents=docs, labels=labels
        )
        return query(spark, data_dir).orderBy("doc_id").collect()

    assert get_predictions(corrupt_labels=True) == get_predictions(corrupt_labels=False)


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, medium_sample):
    passed = collect_by_id(
        queries.document_quality(spark, medium_sample).filter("NOT base_failed"), "kept"
    )
    labels = column(medium_sample, "labels", "quality")
    good, bad = (
        [passed[key] for key in passed if labels.get(key) == label] for label in (1, 0)
    )
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.5


def test_benchmark_overlap_matches_reference_sql(spark, small_sample):
    expected = run_reference_sql(small_sample, "benchmark_overlap")
    assert any(row[-1] for row in expected)
    assert collect_rows(queries.benchmark_overlap(spark, small_sample)) == expected


def test_url_rules_match_reference_sql(spark, medium_sample):
    verdicts = queries.url_verdicts(spark, medium_sample).drop("block_score")
    rule_verdicts = verdicts.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    assert collect_rows(rule_verdicts) == run_reference_sql(
        medium_sample, "url_rule_matches"
    )


def test_near_duplicates_match_all_pairs_reference(spark, medium_sample):
    actual = collect_by_id(
        queries.near_duplicate_groups(spark, medium_sample),
        "n_shingles",
        "component_id",
    )
    assert actual == plain.near_duplicate_groups(
        column(medium_sample, "documents", "text"), 4
    )


def test_token_checksums_match_reference_tokenizer(spark, small_sample):
    texts = column(small_sample, "documents", "text")
    checksums = [
        zlib.crc32(np.array(ids, "<u4")) for ids in reference_token_ids(texts.values())
    ]
    actual = collect_by_id(queries.token_file_digests(spark, small_sample), "ids_crc32")
    assert actual == dict(zip(texts, checksums))


def test_cli_writes_query_result(spark, monkeypatch, odd_tables, odd_rows, tmp_path):
    monkeypatch.setattr("spokelake.llm.__main__.build_session", lambda master: spark)
    main(
        [
            "benchmark_overlap",
            "--data",
            odd_tables,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(odd_rows)
