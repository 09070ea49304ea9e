"""Corpus operators configured with production settings, run against a directory of tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text).
"""

import os
import zlib
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, crc32, sha2, size

from spokelake.llm import urls
from spokelake.llm.decontamination import measure_contamination
from spokelake.llm.html_text import extract_main_text
from spokelake.llm.language import identify_languages, train_language_model
from spokelake.llm.line_runs import find_repeated_runs, remove_runs
from spokelake.llm.near_duplicates import find_near_duplicates
from spokelake.llm.phrase_index import PhraseIndex
from spokelake.llm.pieces import encode_pieces
from spokelake.llm.stages import evaluate_quality
from spokelake.llm.token_files import TokenFiles
from spokelake.llm.toxicity import score_toxicity, train_toxicity_model
from spokelake.sources.scratch import Scratch
from spokelake.sources.tables import read_source_table

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)
SHINGLE_WORDS = 4
TOXICITY_THRESHOLD = 0.3
BENCHMARK_WINDOW_WORDS = 10
END_OF_DOCUMENT_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def get_query_sql(name: str) -> str:
    """Return the DuckDB SQL for the part of a query result that is independent of fitted models."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    """Flag the 25% of documents that are held out from model training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    return fold.eqNullSafe(2).alias("held_out")


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, fitting on the training split."""
    docs = read_source_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_is_held_out()))
    return identify_languages(
        docs.select("doc_id", _is_held_out(), "text"), model
    ).drop("text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    pages = read_source_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using `URL_RULES`, falling back to a GBT spam host model."""
    pages = read_source_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = urls.filter_urls(
        pages, urls.train_url_model(urls.label_by_terms(pages)), URL_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one document per group to keep."""
    docs = read_source_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SHINGLE_WORDS).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and report toxic sentences, fitting on the training split."""
    docs = read_source_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(), "text"
    )
    labels = read_source_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = train_toxicity_model(docs.filter(~col("held_out")), labels)
    return score_toxicity(docs, model, TOXICITY_THRESHOLD).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents and count the words in each that are covered by a benchmark n-gram."""
    docs, benchmark = (
        read_source_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    index = PhraseIndex.build(docs, Scratch(spark, "phrase-index").new_location())
    return measure_contamination(index, benchmark, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's start offset, token count and checksum."""
    token_files = TokenFiles.write(
        read_source_table(spark, data_dir, "documents"),
        Scratch(spark, "tokens").new_location(),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )

    @arrow_udf("long")
    def ids_crc32(token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten().to_numpy().astype("<u4")
        ids_by_doc = np.split(
            flat_ids, np.cumsum(token_ids.value_lengths().to_numpy())
        )[:-1]
        return pa.array([zlib.crc32(ids) for ids in ids_by_doc], pa.int64())

    return (
        token_files.read()
        .withColumn("ids_crc32", ids_crc32("token_ids"))
        .drop("token_ids")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the base rules and language cutoffs."""
    docs, labels = (
        read_source_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels).drop("digest", "lang")


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    docs = read_source_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir)).drop(
        "text"
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    docs = read_source_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_runs(docs, find_repeated_runs(docs))


QUERIES = (
    language_mixtures,
    page_main_text,
    url_verdicts,
    near_duplicate_groups,
    toxicity_scores,
    benchmark_overlap,
    token_file_digests,
    document_quality,
    piece_encoding,
    line_deduplication,
)
