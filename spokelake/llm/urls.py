"""URL filtering: explicit rules first, gradient-boosted trees on lexical features for the rest."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from spokelake.llm.tables import ascii_lower, with_join_hint, with_struct_fields
from spokelake.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, pharma spam, adult, tracking and other spam sites.
SPAM_TERMS = """
    ads adserver bet bets betting casino jackpot pills poker porn slots spam tracker viagra xxx
""".split()

# Suffix statistics are computed for the last one, two and three DNS labels of a host.
_SUFFIX_DEPTHS = (1, 2, 3)
_PRIOR_URLS = 2.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier and its host suffix statistics. Without trees, all URLs score ``prior``."""

    suffixes: DataFrame
    prior: float
    trees: GBTClassificationModel | None


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def label_by_terms(pages: DataFrame, terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Label each ``url`` as ``blocked`` if its host contains one of the terms as a whole word.

    Use these weak labels to bootstrap a model when no reviewed labels exist yet.
    """
    pattern = f"(?<![a-z])({'|'.join(map(re.escape, terms))})(?![a-z])"
    return pages.select("url", url_host(col("url")).rlike(pattern).alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    n_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train on rows with a ``url`` and a ``blocked`` label, ignoring rows where either is null.

    Suffix statistics cover all rows. The trees are fitted to the ``max_examples`` distinct rows
    with the smallest hashes. To prevent target leakage, URLs are split into two folds and each
    example uses out-of-fold statistics. No trees are fitted unless both classes are present, and
    a model trained on no examples allows everything.
    """
    spark = labelled.sparkSession
    labels = labelled.select(
        "url", col("blocked").cast("boolean").cast("int").alias("label")
    )
    labels = labels.dropna().withColumn("half", pmod(xxhash64("url"), lit(2)))
    with Scratch(spark, "url-training") as scratch:
        suffixes = explode(
            array(*(_host_suffix_hash(col("url"), n) for n in _SUFFIX_DEPTHS))
        )
        by_fold, metrics = scratch.save_measured(
            labels.select(suffixes.alias("suffix"), "half", "label")
            .groupBy("suffix", "half")
            .agg(count("*").alias("urls"), F.sum("label").alias("blocked")),
            rows=count("*"),
            prior=try_divide(F.sum("blocked"), F.sum("urls")),
        )
        prior = metrics["prior"] or 0.0
        sums = [F.sum(name).alias(name) for name in ("urls", "blocked")]
        suffix_stats = Scratch(spark, "url-model").save_counted(
            by_fold.groupBy("suffix").agg(*sums)
        )
        if prior in (0, 1):
            return UrlModel(with_join_hint(*suffix_stats), prior, None)
        sample = (
            labels.distinct()
            .orderBy(xxhash64("url"), "url", "label")
            .limit(max_examples)
        )
        oof_stats = with_join_hint(
            by_fold.withColumn("half", 1 - col("half")), metrics["rows"]
        )
        examples = scratch.save(
            _with_features(sample, oof_stats, prior).select("features", "label")
        )
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=1
        )
        return UrlModel(with_join_hint(*suffix_stats), prior, classifier.fit(examples))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``verdict`` for each row's ``url``, replacing columns with the same names.

    Also adds ``host``, ``path``, the longest matching ``rule`` (the first on ties, null if none
    match) and the model's ``block_score``. A matching rule overrides the model. Otherwise, URLs
    scoring at least ``threshold`` are blocked. A null URL is treated as an empty string.
    """
    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    packed = pages.select(struct("*").alias("page"), "url")
    if model.trees is None:
        scored, score = packed, lit(float(model.prior))
    else:
        scored = model.trees.transform(
            _with_features(packed, model.suffixes, model.prior)
        )
        score = vector_to_array(col("probability"))[1]
    df = scored.select(col("page").withField("block_score", score).alias("page"))
    url = col("url")
    df = df.select("page.*").withColumns({"host": url_host(url), "path": url_path(url)})
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    fallback = struct(
        lit(None).cast("string").alias("rule"), model_verdict.alias("verdict")
    )
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return with_struct_fields(
        df, coalesce(*map(_rule_verdict, longest_first), fallback)
    )


def _rule_verdict(rule: UrlRule) -> Column:
    host = col("host")
    matches_host = (host == rule.host) | host.endswith(f".{rule.host}")
    name = lit(rule.host + rule.path)
    verdict = lit(rule.verdict)
    result = struct(name.alias("rule"), verdict.alias("verdict"))
    return when(matches_host & col("path").startswith(rule.path), result)


def _host_suffix_hash(url: Column, depth: int) -> Column:
    return xxhash64(lit(depth), substring_index(url_host(url), ".", -depth))


def _with_features(df: DataFrame, suffix_stats: DataFrame, prior: float) -> DataFrame:
    join_keys = [
        name for name in suffix_stats.columns if name not in ("urls", "blocked")
    ]
    suffix_features = []
    for depth in _SUFFIX_DEPTHS:
        renames = {name: f"{name}_{depth}" for name in ("urls", "blocked")}
        df = df.withColumn("suffix", _host_suffix_hash(col("url"), depth))
        df = df.join(suffix_stats.withColumnsRenamed(renames), join_keys, "left")
        urls, blocked = (coalesce(name, lit(0)) for name in renames.values())
        suffix_features += [
            log1p(urls),
            (blocked + _PRIOR_URLS * prior) / (urls + _PRIOR_URLS),
        ]
    url = coalesce("url", lit(""))
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    parts = {"url": url, "host": url_host(url), "path": url_path(url), "query": query}
    values = [
        c.cast("double")
        for c in [*_lexical_features(*map(col, parts)), *suffix_features]
    ]
    return df.withColumns(parts).withColumn("features", array_to_vector(array(*values)))


def _lexical_features(
    url: Column, host: Column, path: Column, query: Column
) -> list[Column]:
    return [
        *(length(part) for part in (url, host, path, query)),
        _count(path, "/"),
        _count(host, "."),
        _count(host, "-"),
        _count(url, "%@_~"),
        *(_digit_ratio(part) for part in (url, host)),
        *(entropy(part) for part in (url, host)),
        regexp_count(query, lit("[^&;]+")),
        _count(query, "="),
    ]


def _count(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _digit_ratio(text: Column) -> Column:
    return _count(text, "0123456789") / greatest(length(text), lit(1))


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits; 0 for an empty string."""
    sorted_chars = array_join(sort_array(regexp_extract_all(text, lit("(?s)."), 0)), "")
    counts = transform(regexp_extract_all(sorted_chars, lit(r"(?s)(.)\1*+"), 0), length)
    size = greatest(length(text), lit(1))
    return (
        log2(size)
        - aggregate(counts, lit(0.0), lambda acc, n: acc + n * log2(n)) / size
    )
