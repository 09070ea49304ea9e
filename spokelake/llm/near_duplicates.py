"""Cluster near-duplicate documents by the similarity of their word shingle sets.

Documents with identical sets are deduplicated first. A cheap search then connects most of each
near-duplicate cluster, so the full `ChosenPath` search can skip pairs within it. Every candidate
pair is verified against the full shingle sets of both texts. A cluster's pairs are never fully
enumerated, regardless of its size.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
    struct,
)

from spokelake.llm import runtime, shingles
from spokelake.llm.chosen_path import ChosenPath
from spokelake.llm.components import find_connected_components
from spokelake.llm.tables import (
    ROW_KEY,
    join_by_row_key,
    lookup,
    row_key,
    with_join_hint,
    with_struct_fields,
)
from spokelake.sources.scratch import Scratch


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    search: ChosenPath = ChosenPath(threshold=0.8),
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least the search threshold.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words produces one shingle; a null text or one without words produces none
    and never matches.

    Returns one row per input row with its `ROW_KEY`, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` in its cluster) and ``kept`` (true if that is the row's own id). Rows that share an
    id are evaluated independently by text. A row with a null id is kept only if every id in its
    cluster is null.
    """
    spark = docs.sparkSession
    result_scratch = Scratch(spark, "near-duplicates")

    def sketch_shingles(texts: pa.Array) -> pa.Array:
        return shingles.compute_sketches(texts, shingle_words)

    texts = docs.select(*row_key(), "text")
    sketch_udf = runtime.make_text_udf(spark, sketch_shingles, shingles.SKETCH_SCHEMA)
    with Scratch(spark, "set-join") as scratch:
        sketches = scratch.save(
            with_struct_fields(texts, sketch_udf("text")).drop("text")
        )
        sets = scratch.save(_deduplicate_sets(sketches))
        components = _cluster_sets(sets, texts, shingle_words, search, scratch)
        canonical_ids = lookup(
            _get_canonical_ids(_assign_components(sets, components), scratch),
            result_scratch,
        )
        doc_fingerprints = result_scratch.save(sketches.drop("tokens", "parities"))
    component_id = coalesce("founder", "doc_id")
    return doc_fingerprints.join(canonical_ids, "fingerprint", "left").select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` by `find_near_duplicates`, dropping repeated rows.

    Rows without shingles pass through unchanged.
    """
    key_counts = groups.filter(col("n_shingles") > 0).groupBy(*ROW_KEY, "kept").count()
    duplicate_keys, metrics = Scratch(docs.sparkSession, "copies").save_measured(
        key_counts.filter(~col("kept") | (col("count") > 1)),
        rows=count("*"),
        repeated=count_if("kept"),
    )
    unaffected_docs, _ = join_by_row_key(
        docs, with_join_hint(duplicate_keys, metrics["rows"]), "left_anti"
    )
    if not metrics["repeated"]:
        return unaffected_docs
    repeated_docs, _ = join_by_row_key(
        docs, with_join_hint(duplicate_keys.filter("kept"), metrics["repeated"]), "semi"
    )
    return unaffected_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per non-empty shingle set, with a representative row and the minimum id."""
    grouped = sketches.filter(col("n_shingles") > 0).groupBy("fingerprint")
    representative = F.min(struct(*ROW_KEY, "n_shingles", "tokens", "parities")).alias(
        "example"
    )
    distinct_sets = grouped.agg(
        representative, F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    sets_with_ids = distinct_sets.withColumn("set_id", monotonically_increasing_id())
    return sets_with_ids.select(
        "set_id", "fingerprint", "first_id", "copies", "example.*"
    )


def _cluster_sets(
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    search: ChosenPath,
    scratch: Scratch,
) -> DataFrame:
    singletons = sets.withColumn("component", col("set_id"))
    seed_pairs = search.likeliest_pairs(singletons, scratch)
    seed_pairs = _verify_candidate_pairs(
        seed_pairs, sets, texts, shingle_words, search.threshold, scratch
    )
    components = find_connected_components(seed_pairs, scratch)
    cross_component_pairs = search.all_pairs(
        _assign_components(sets, components), scratch
    )
    cross_component_pairs = _verify_candidate_pairs(
        cross_component_pairs, sets, texts, shingle_words, search.threshold, scratch
    )
    if cross_component_pairs.isEmpty():
        return components
    return find_connected_components(cross_component_pairs.union(components), scratch)


def _assign_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))


def _verify_candidate_pairs(
    pairs: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    scratch: Scratch,
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold.

    Only the texts of candidate pairs are shuffled.
    """
    pairs, pair_count = scratch.save_counted(pairs)
    if not pair_count:
        return pairs
    min_similarity = Fraction(str(threshold))

    @arrow_udf("boolean")
    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        for pair in zip(left_texts, right_texts):
            left, right = (
                shingles.build_shingle_set(text.as_py(), shingle_words) for text in pair
            )
            intersection_size = len(left & right)
            results.append(
                intersection_size
                >= min_similarity * (len(left) + len(right) - intersection_size)
            )
        return pa.array(results, pa.bool_())

    with Scratch(pairs.sparkSession, "pair-texts") as local_scratch:
        candidate_ids = pairs.select(explode(array("one", "other")).alias("set_id"))
        candidate_sets = sets.join(
            with_join_hint(candidate_ids, 2 * pair_count), "set_id", "semi"
        )
        keys = lookup(candidate_sets.select("set_id", *ROW_KEY), local_scratch)
        joined, struct_col = join_by_row_key(texts, keys, "inner")
        texts_with_set_ids = joined.select(
            f"{struct_col}.set_id", col("text").cast("binary")
        )
        candidate_texts = local_scratch.save(
            texts_with_set_ids.dropDuplicates(["set_id"])
        )
        pairs_with_texts = pairs
        for side in ("one", "other"):
            pairs_with_texts = pairs_with_texts.join(
                candidate_texts.toDF(side, f"{side}_text").hint("merge"), side
            )
        verified_pairs = pairs_with_texts.filter(are_similar("one_text", "other_text"))
        return scratch.save(verified_pairs.select("one", "other"))


def _get_canonical_ids(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each fingerprint to the smallest id in its component, omitting single-row components."""
    component_stats = sets.groupBy("component").agg(
        F.min("first_id").alias("founder"), F.sum("copies").alias("rows")
    )
    multi_row_components = lookup(component_stats.filter(col("rows") > 1), scratch)
    return sets.join(multi_row_components, "component").select("fingerprint", "founder")
