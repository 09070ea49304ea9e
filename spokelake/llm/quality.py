"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule rejects a document when a ratio (of symbols, capitals, repeats and so on) exceeds a
cutoff. Cutoffs are calibrated per stratum, such as a language, on held-out labelled documents not
used for any other fitting. An exact binomial bound limits how strict they can be.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count_if,
    greatest,
    lit,
    size,
    struct,
    when,
)

from spokelake.llm import arrays, binomial, runtime
from spokelake.llm.tables import (
    to_binary_labels,
    unique_column_name,
    lookup,
    with_struct_fields,
)
from spokelake.sources.scratch import Scratch

# Each rule limits the ratio of two metrics, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_non_letters": string.punctuation + string.digits,
}
_REPETITION_METRICS = ("n_lines", "n_dup_lines", "n_repeat_words")
METRICS = ("n_words", "word_chars", *_COUNTED_CHARACTERS, *_REPETITION_METRICS)

_REPEAT_WINDOW = 3
# Cutoffs are multiples of 1 / _CUTOFF_STEPS. This grid is fixed before any labels are seen.
_CUTOFF_STEPS = 500


@dataclass(frozen=True)
class Cutoffs:
    """Stored cutoffs: one row per ``stratum`` and one column per rule, null if it is disabled."""

    stratum_column: str
    table: DataFrame


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the `METRICS` of each row's full ``text``, overwriting columns with the same names.

    Words are split on ASCII whitespace, and null text has no words. ``word_chars`` counts their
    code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate
    an earlier line. ``n_repeat_words`` counts the words covered by a trigram that occurs more than
    once in the text. ``base_failed`` is true if there are fewer than `MIN_WORDS` words or more than
    `MAX_REPEAT_PERCENT` percent of them are repeated.
    """
    schema = ", ".join(f"{name} long" for name in METRICS)
    metrics_df = with_struct_fields(
        docs, runtime.make_text_udf(docs.sparkSession, _measure, schema)("text")
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return metrics_df.withColumn("base_failed", base_failed)


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> Cutoffs:
    """Calibrate cutoffs from document metrics and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    With probability ``confidence``, the combined rules reject at most ``max_false_rejection`` of
    the good documents that pass the base rules, in all strata simultaneously.

    The good labelled documents divide a stratum into statistically equivalent blocks (Tukey, 1947),
    and a cutoff that rejects k of those documents rejects at most k + 1 blocks. The exact binomial
    tail gives each stratum a budget of blocks, at a significance level Bonferroni-corrected across
    strata. Blocks are allocated round-robin to the rules in their listed order. Each rule then
    selects the cutoff within its budget that makes the fewest errors on the labels, taking the
    middle one on ties. The actual false rejection rate is therefore usually far below the bound.

    A rule is disabled if there are too few good labels to allocate it a block, or if it would not
    reduce errors. Null is a separate stratum. Null labels are ignored, and duplicate ``doc_id``
    rows count once per stratum, using their worst metrics.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "max_false_rejection and confidence must lie strictly between 0 and 1"
        )
    runtime.prepare(metrics_df.sparkSession)
    with Scratch(metrics_df.sparkSession, "calibration") as scratch:
        histograms = scratch.save(
            _build_histograms(metrics_df, labels, stratum_column, scratch)
        )
        num_strata = histograms.select("stratum").distinct().count()
        alpha = (1 - confidence) / max(num_strata, 1)

        def select_cutoff(histogram: pa.Table) -> pa.Table:
            cutoff = pa.array(
                [_select_best_cutoff(histogram, max_false_rejection, alpha)],
                pa.float64(),
            )
            return histogram.select(["stratum", "rule"])[:1].append_column(
                "cutoff", cutoff
            )

        rule_cutoffs = histograms.groupBy("stratum", "rule").applyInArrow(
            select_cutoff, "stratum string, rule string, cutoff double"
        )
        pivot_columns = (
            F.max(when(col("rule") == rule, col("cutoff"))) for rule in RULES
        )
        table = (
            rule_cutoffs.groupBy("stratum").agg(*pivot_columns).toDF("stratum", *RULES)
        )
        return Cutoffs(stratum_column, lookup(table))


def apply_quality_rules(metrics_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Evaluate the rules on document metrics, adding ``failed_rules`` and ``kept`` columns.

    A ratio equal to its cutoff passes. Only the base rules apply in a stratum without labels.
    """
    temp_column = unique_column_name(metrics_df, "_cutoffs")
    stratum_cutoffs = col(temp_column)
    joined = metrics_df.join(
        cutoffs.table.select(struct("*").alias(temp_column)),
        col(cutoffs.stratum_column)
        .cast("string")
        .eqNullSafe(stratum_cutoffs["stratum"]),
        "left",
    )
    failures = (
        when(_min_passing_step(rule) / _CUTOFF_STEPS > stratum_cutoffs[rule], rule)
        for rule in RULES
    )
    evaluated = joined.withColumn("failed_rules", array_compact(array(*failures))).drop(
        temp_column
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _min_passing_step(rule: str) -> Column:
    """Return the smallest cutoff, in grid steps, at which a document passes the rule."""
    numerator, denominator = RULES[rule]
    return ceil(col(numerator) * _CUTOFF_STEPS / greatest(denominator, lit(1)))


def _build_histograms(
    metrics_df: DataFrame, labels: DataFrame, stratum_column: str, scratch: Scratch
) -> DataFrame:
    steps = metrics_df.filter(~col("base_failed")).select(
        "doc_id",
        col(stratum_column).cast("string").alias("stratum"),
        *(_min_passing_step(rule).alias(rule) for rule in RULES),
    )
    return (
        steps.join(lookup(to_binary_labels(labels, "quality"), scratch), "doc_id")
        .groupBy("doc_id", "stratum", "label")
        .agg(*(F.max(rule).alias(rule) for rule in RULES))
        .unpivot(["stratum", "label"], list(RULES), "rule", "step")
        .groupBy("stratum", "rule", "step")
        .agg(count_if("label").alias("good"), count_if(~col("label")).alias("bad"))
    )


def _select_best_cutoff(
    histogram: pa.Table, max_false_rejection: float, alpha: float
) -> float | None:
    steps = histogram["step"].to_numpy()
    good, bad = (
        np.bincount(steps, histogram[name].to_numpy(), _CUTOFF_STEPS + 1)
        for name in ("good", "bad")
    )
    false_rejections = good.sum() - good.cumsum()
    true_rejections = bad.sum() - bad.cumsum()
    block_budget = binomial.critical_count(int(good.sum()), max_false_rejection, alpha)
    rule_budget = len(
        range(list(RULES).index(histogram["rule"][0].as_py()), block_budget, len(RULES))
    )
    gain = np.where(
        false_rejections < rule_budget, true_rejections - false_rejections, 0
    )
    if gain.max() <= 0:
        return None
    best_steps = np.flatnonzero(gain == gain.max())
    return best_steps[len(best_steps) // 2] / _CUTOFF_STEPS


def _measure(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.to_bytes(texts)
    raw = data.tobytes()

    def count_characters(characters: str) -> np.ndarray:
        mask = raw.translate(bytes(chr(byte) in characters for byte in range(256)))
        return arrays.segment_sums(np.frombuffer(mask, np.uint8), offsets, np.int64)

    words = arrays.split_words(texts)
    line_counts, distinct_line_counts = _count_lines(texts)
    return arrays.struct(
        n_words=words.sizes,
        word_chars=pc.utf8_length(texts).to_numpy()
        - count_characters(string.whitespace),
        **{
            name: count_characters(characters)
            for name, characters in _COUNTED_CHARACTERS.items()
        },
        n_lines=line_counts,
        n_dup_lines=line_counts - distinct_line_counts,
        n_repeat_words=_count_repeated_words(words),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()[is_nonblank]
    distinct_line_docs, _ = arrays.distinct_pairs(
        doc_indices, lines.dictionary_encode().indices.to_numpy()[is_nonblank]
    )
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_line_docs, minlength=len(texts)
    )


def _count_repeated_words(words: arrays.WordBatch) -> np.ndarray:
    starts = arrays.concat_ranges(
        words.bounds[:-1], np.maximum(words.sizes - _REPEAT_WINDOW + 1, 0)
    )
    doc_word_hashes = arrays.mix64(
        arrays.group_indices(words.sizes) << 32 | words.codes
    )
    ngram_hashes = arrays.hash_windows(doc_word_hashes, _REPEAT_WINDOW)[starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~arrays.mark_run_starts(ngram_hashes[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return arrays.segment_sums(is_repeated, words.bounds, np.int64)
