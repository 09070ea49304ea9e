"""Detect training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from spokelake.llm.phrase_index import PhraseIndex, tokenize_for_index
from spokelake.llm.tables import ROW_KEY

_INDEX_ROW_KEY = ["segment", "ordinal"]


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each item's ``text`` into sliding windows of ``window_words`` words for phrase search.

    A shorter item produces one window; a null text or one without words produces none.
    """
    if window_words < 1:
        raise ValueError("window_words must be 1 or more")
    items = benchmark.select(
        col("item_id").cast("string"), tokenize_for_index("text").alias("words")
    )
    last_start = greatest(size("words") - window_words + 1, lit(1))
    starts = explode(sequence(lit(1), last_start)).alias("start")
    windows = items.filter(size("words") > 0).select("*", starts)
    return windows.select(
        "item_id", F.slice("words", "start", window_words).alias("terms")
    )


def find_passages(
    index: PhraseIndex, benchmark: DataFrame, window_words: int = 13, slop: int = 0
) -> DataFrame:
    """Return the `PhraseIndex.search` spans that match benchmark windows, with their ``doc_id``."""
    spans = index.search(build_benchmark_windows(benchmark, window_words), slop)
    doc_ids = index.documents().select(*_INDEX_ROW_KEY, "doc_id")
    return doc_ids.join(spans, _INDEX_ROW_KEY).drop(*_INDEX_ROW_KEY)


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window_words: int = 13, slop: int = 0
) -> DataFrame:
    """Compute the overlap with benchmark windows for every indexed row, including duplicates.

    The result has the `ROW_KEY`; ``n_words``; ``n_hit``, the number of words covered by any match;
    ``item_ids``, the distinct matching item ids as sorted strings; and ``contaminated``, true if
    any word is covered. A null text has no words. An item with a null id counts towards ``n_hit``
    but is omitted from ``item_ids``.
    """
    spans = index.search(build_benchmark_windows(benchmark, window_words), slop)
    hits = spans.groupBy(_INDEX_ROW_KEY).agg(
        _count_covered_words(
            sort_array(collect_set(struct("first_word", "end_word")))
        ).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return (
        index.documents()
        .join(hits, _INDEX_ROW_KEY, "left")
        .select(
            *ROW_KEY,
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end_word"])
        new_words = end - greatest(acc["end"], span["first_word"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("words"), zero.alias("end")), merge_span)[
        "words"
    ]
