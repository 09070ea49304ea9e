"""Corpus operators as pipeline stages that take documents and return the filtered documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokelake.llm.decontamination import measure_contamination
from spokelake.llm.line_runs import find_repeated_runs, remove_runs
from spokelake.llm.near_duplicates import find_near_duplicates, deduplicate_by_group
from spokelake.llm.phrase_index import PhraseIndex
from spokelake.llm.quality import (
    calibrate_cutoffs,
    apply_quality_rules,
    measure_quality,
)
from spokelake.llm.tables import unique_column_name, row_key, without
from spokelake.sources.scratch import Scratch, materialize


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute quality metrics once, calibrate cutoffs per language and rule, and apply them."""
    metrics = materialize(
        measure_quality(docs.select(*row_key(), "lang", "text")).drop("text")
    )
    return apply_quality_rules(metrics, calibrate_cutoffs(metrics, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop documents rejected by `evaluate_quality`, including those with null or empty text."""
    return without(docs, evaluate_quality(docs, labels).filter(~col("kept")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Documents that were already null or blank are kept. If an ``n_chars`` column exists, it is
    recomputed for the modified texts.
    """
    removed_col = "n_lines_removed"
    temp_col = unique_column_name(docs, "_aside")
    deduped = remove_runs(
        docs.withColumnRenamed(removed_col, temp_col), find_repeated_runs(docs)
    )
    is_unchanged = col(removed_col) == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length)
        deduped = deduped.withColumn("n_chars", n_chars)
    return (
        deduped.filter(is_unchanged | col("text").rlike(r"\S"))
        .drop(removed_col)
        .toDF(*docs.columns)
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Texts with no words are all kept."""
    return deduplicate_by_group(docs, find_near_duplicates(docs, shingle_words))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Texts with no words are kept."""
    with Scratch(docs.sparkSession, "phrase-index") as scratch:
        index = PhraseIndex.build(docs, scratch.new_location())
        overlaps = measure_contamination(index, benchmark, window_words)
        return without(docs, overlaps.filter("contaminated"))
