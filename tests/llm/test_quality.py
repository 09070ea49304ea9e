import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from spokelake.llm import binomial
from spokelake.llm.quality import (
    METRICS,
    RULES,
    calibrate_cutoffs,
    apply_quality_rules,
    measure_quality,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, prose, table


def make_quality_metrics_df(spark, rows):
    """Build document metrics that vary only in language, symbols per 1,000 characters and label."""
    schema = "doc_id long, lang string, symbols long, quality int"
    df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    metrics = {"word_chars": lit(1_000), "n_symbols": col("symbols")}
    metrics |= {"base_failed": lit(False)}
    return df.withColumns(dict.fromkeys(METRICS, lit(0)) | metrics)


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "A", "b", "é#", "<|>", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        prose(rng, 49),
        prose(rng, 600_000),
    ]
    expected = [plain.quality_measures(text) for text in texts]
    actual = collect_by_id(
        measure_quality(table(spark, enumerate(texts))), *expected[0]
    )
    assert actual == {
        doc_id: tuple(metrics.values()) for doc_id, metrics in enumerate(expected)
    }


@pytest.mark.parametrize("count", [-1, 0, 3, 15, 16, 40, 299, 300])
def test_binomial_cdf_matches_exact_sum(count):
    terms = (
        math.comb(300, k) * Fraction(19 ** (300 - k), 20**300) for k in range(count + 1)
    )
    assert binomial.cdf(count, 300, 0.05) == pytest.approx(float(sum(terms)), rel=1e-9)


def test_calibrates_cutoff_per_stratum_only_with_enough_labels(spark):
    # With three strata the significance level is 0.05 / 3; 0.95 ** n is below it for n >= 80 good labels.
    rows = [("prose", 10, 1)] * 80 + [
        ("prose", 200, 0),
        (None, 900, 0),
        ("rare", 900, 0),
    ]
    rows += [(None, 300, 1)] * 80 + [("rare", 10, 1)] * 79 + [("rare", 10, None)]
    holdout_df = make_quality_metrics_df(spark, rows)
    cutoffs = calibrate_cutoffs(holdout_df.union(holdout_df), holdout_df)
    symbol_cutoffs = collect_by_id(cutoffs.table, "symbols", key="stratum")
    assert symbol_cutoffs == {"prose": 0.104, None: 0.6, "rare": None}

    new_rows = [
        ("prose", 104, None),
        ("prose", 105, None),
        (None, 500, None),
        ("unseen", 999, None),
    ]
    assert collect_by_id(
        apply_quality_rules(make_quality_metrics_df(spark, new_rows), cutoffs),
        "kept",
        "failed_rules",
    ) == {
        0: (True, []),
        1: (False, ["symbols"]),
        2: (True, []),
        3: (True, []),
    }


def test_joint_false_rejection_bound_holds_when_labels_suggest_stricter_cutoffs(spark):
    rng, rows = random.Random(1), []
    for stratum in map(str, range(30)):
        for label, min_value in [(1, 1)] * 500 + [(0, 501)] * 700:
            rows.append(
                (
                    len(rows),
                    stratum,
                    label,
                    *(rng.randint(min_value, 1_000) for _ in RULES),
                )
            )
    numerators, denominators = zip(*RULES.values())
    holdout_df = spark.createDataFrame(
        rows, ["doc_id", "lang", "quality", *numerators]
    ).withColumns(dict.fromkeys(denominators, lit(1_000)) | {"base_failed": lit(False)})
    cutoffs = calibrate_cutoffs(holdout_df, holdout_df, max_false_rejection=0.1)
    # Ratios for good documents are uniformly distributed, and a disabled rule passes them all.
    false_rejection_rates = [
        1 - math.prod(row[1:]) for row in cutoffs.table.fillna(1.0).collect()
    ]
    assert len(false_rejection_rates) == 30
    assert 0.02 < min(false_rejection_rates) and max(false_rejection_rates) <= 0.1
