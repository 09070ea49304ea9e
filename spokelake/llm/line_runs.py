"""Deduplicate runs of lines that already occur earlier in the corpus.

Lines are mapped to integer ids, and consecutive lines that each occur more than once form one input
sequence for a suffix array. A unique line cannot be part of a repeated run, so most of the corpus
is excluded from the suffix array.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    array_size,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokelake.llm.suffix_array import find_longest_previous_factors
from spokelake.llm.tables import (
    ROW_KEY,
    join_by_row_key,
    lookup,
    row_key,
    with_join_hint,
)
from spokelake.sources.scratch import Scratch, materialize

_LINE_HASH = ["hash_a", "hash_b"]
# Number of mask flags equivalent in size to one narrow row.
_FLAGS_PER_ROW = 64
_WHITE_SPACE = " \t\x0b\x0c\r"


def find_repeated_runs(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Find maximal line runs that repeat an earlier run and have at least ``min_chars`` characters.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace. Blank lines are skipped
    and do not break a run. A short line that repeats by chance is not reported unless it is part
    of a longer run. Earlier means a smaller ``doc_id``, or an earlier line of the same text; runs
    never span documents, but may overlap each other.

    Each run has the document's `ROW_KEY`, zero-based ``first_line`` and ``last_line``, ``n_chars``,
    and the start of an earlier occurrence: ``source_doc_id`` and ``source_line``. Rows with the
    same id and text are treated as one document. Different texts with the same id are ordered by
    digest, and null ids sort last.
    """
    with Scratch(docs.sparkSession, "line-runs") as scratch:
        sequences = scratch.save(
            _find_candidate_sequences(
                scratch.save(_explode_lines(docs)), min_chars, scratch
            )
        )
        matches = find_longest_previous_factors(
            sequences.select("sequence", "symbols"), scratch
        )
        # Among matches that end at the same line, the one that starts first contains the others.
        maximal_runs = (
            matches.groupBy("sequence", (col("offset") + col("length")).alias("end"))
            .agg(
                F.min(struct("offset", "source_sequence", "source_offset")).alias("run")
            )
            .select("sequence", "end", "run.*")
        )
        return materialize(
            _locate_runs(maximal_runs, sequences.hint("merge"), min_chars)
        )


def remove_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from each ``text``, including their blank lines.

    All rows are retained and ``n_lines_removed`` is added, overwriting any column of that name.
    Texts without runs, including nulls, are unchanged; a text with all lines removed becomes empty.
    """
    line_masks, metrics = Scratch(docs.sparkSession, "removed-lines").save_measured(
        _build_line_masks(runs), rows=F.sum(1 + size("mask") / _FLAGS_PER_ROW)
    )
    joined, struct_col = join_by_row_key(
        docs, with_join_hint(line_masks, metrics["rows"] or 0), "left"
    )
    mask = col(struct_col)["mask"]
    retained_lines = F.filter(
        split("text", "\n"), lambda _, i: ~get(mask, i).eqNullSafe(True)
    )
    removed_count = array_size(array_remove(mask, False))
    output_columns = {
        "text": when(mask.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines_removed": coalesce(removed_count, lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(struct_col)


def _build_line_masks(runs: DataFrame) -> DataFrame:
    """Build a per-document boolean mask of lines covered by a run, up to the end of the last run."""
    start = col("first_line")
    end = col("last_line") + 1
    preceding_window = (
        Window.partitionBy(ROW_KEY)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = col("reached")
    gap = array_repeat(lit(False), start - prev_max_end)
    flags = concat(gap, array_repeat(lit(True), end - greatest(start, prev_max_end)))
    mask_segments = sort_array(collect_list(struct(start, flags.alias("flags"))))
    return (
        runs.withColumn("reached", coalesce(F.max(end).over(preceding_window), lit(0)))
        .groupBy(ROW_KEY)
        .agg(flatten(mask_segments["flags"]).alias("mask"))
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its index among them (``place``) and a 128-bit hash."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        hashes = (xxhash64(lit(name), line).alias(name) for name in _LINE_HASH)
        return struct(line_number.alias("line"), length(line).alias("chars"), *hashes)

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    non_blank = F.filter(
        transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )
    keyed = docs.select(*row_key(), "text")
    exploded = keyed.select(*ROW_KEY, posexplode(non_blank).alias("place", "described"))
    return exploded.select(*ROW_KEY, "place", "described.*")


def _find_candidate_sequences(
    lines: DataFrame, min_chars: int, scratch: Scratch
) -> DataFrame:
    """Find sequences of consecutive repeated lines that are long enough to contain a run.

    Sequences are numbered in corpus order. ``totals`` holds the cumulative character count before
    each line and after the last.
    """
    repeated = lines.groupBy(_LINE_HASH).count().filter(col("count") > 1)
    symbol_ids = repeated.select(
        *_LINE_HASH, monotonically_increasing_id().alias("symbol")
    )
    doc_window = Window.partitionBy(ROW_KEY).orderBy("place")
    window_columns = {
        "gaps": col("place") - row_number().over(doc_window),
        "total": F.sum("chars").over(doc_window),
    }
    entries = sort_array(collect_list(struct("line", "total", "symbol"))).alias(
        "entries"
    )
    initial_total = F.min(col("total") - col("chars")).alias("opening")
    return (
        lines.join(lookup(symbol_ids, scratch), _LINE_HASH)
        .drop(*_LINE_HASH)
        .distinct()
        .withColumns(window_columns)
        .groupBy(*ROW_KEY, "gaps")
        .agg(entries, initial_total, F.sum("chars").alias("n_chars"))
        .filter(col("n_chars") >= min_chars)
        .orderBy(asc_nulls_last("doc_id"), "digest", "gaps")
        .select(
            monotonically_increasing_id().alias("sequence"),
            *ROW_KEY,
            col("entries.symbol").alias("symbols"),
            col("entries.line").alias("lines"),
            array_prepend("entries.total", col("opening")).alias("totals"),
        )
    )


def _locate_runs(runs: DataFrame, sequences: DataFrame, min_chars: int) -> DataFrame:
    offset = col("offset").cast("int")
    end = col("end").cast("int")
    located_runs = runs.join(sequences, "sequence").select(
        *ROW_KEY,
        get("lines", offset).alias("first_line"),
        get("lines", end - 1).alias("last_line"),
        (get("totals", end) - get("totals", offset)).alias("n_chars"),
        "source_sequence",
        "source_offset",
    )
    sources = sequences.select(
        col("sequence").alias("source_sequence"),
        col("doc_id").alias("source_doc_id"),
        "lines",
    )
    return (
        located_runs.filter(col("n_chars") >= min_chars)
        .join(sources, "source_sequence")
        .withColumn("source_line", get("lines", col("source_offset").cast("int")))
        .drop("source_sequence", "source_offset", "lines")
    )
