"""Candidate search for the chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples ``1 / threshold`` MinHash positions on average, and assigns each of its sets
to one child per position, keyed by the set's MinHash value there. A pair at the threshold therefore
shares one node per level on average, while less similar pairs are separated. Small nodes are
compared exhaustively, and independent trees increase recall.

Each set is a row with a ``set_id``, its known connected ``component`` and a sketch. Pairs within a
component are never compared, so a node counts as small when few of its sets are outside its
largest component. The ``outsiders`` column holds that count.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spokelake.llm import arrays, binomial, runtime, shingles
from spokelake.llm.tables import with_join_hint
from spokelake.sources.scratch import Scratch

# Counting node sizes requires a shuffle, so it only runs every few levels.
_LEVELS_PER_COUNT = 3
_SEED_TREES = 4
_SEED_TILE = 64
_PAIR_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class ChosenPath:
    """Candidate search that finds a pair at ``threshold`` with probability at least ``recall``.

    The bound applies to pairs that reach the full depth of ``3 * counts`` levels; most reach a leaf
    earlier and are missed far less often. Nodes that are still large at full depth are also compared
    exhaustively, in tiles of about ``2 * leaf_size`` sets.
    """

    threshold: float
    recall: float = 0.999
    leaf_size: int = 256
    counts: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of MinHash matches, set to use at most 1% of the false negative budget."""
        cumulative_probs = binomial.pmf(shingles.NUM_MINHASHES, self.threshold).cumsum()
        return int(np.searchsorted(cumulative_probs, (1 - self.recall) / 100))

    @cached_property
    def trees(self) -> int:
        """The number of trees needed for ``recall``, based on a shared path's survival probability."""
        match_counts = np.arange(shingles.NUM_MINHASHES + 1)
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival_probs = (match_counts >= self.least_agreement).astype(float)
        for _ in range(self.counts * _LEVELS_PER_COUNT):
            child_miss_probs = (
                1 - survival_probs * match_counts / shingles.NUM_MINHASHES
            )
            survival_probs = 1 - child_miss_probs**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_probs
            )
        match_pmf = binomial.pmf(shingles.NUM_MINHASHES, self.threshold)
        if match_pmf[survival_probs > 0].sum() <= self.recall:
            raise ValueError(
                "the sketches are too short for this recall at so low a threshold"
            )
        miss_rates = (
            (n, match_pmf @ (1 - survival_probs) ** n) for n in itertools.count(1)
        )
        return next(n for n, miss_rate in miss_rates if miss_rate <= 1 - self.recall)

    def likeliest_pairs(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Find a few pairs per set using shallow trees, enough to link most near-duplicate groups."""
        members, _ = self._descend(
            _assign_root_nodes(sets, range(-_SEED_TREES, 0)), scratch
        )
        salt = pmod(xxhash64("node", "set_id"), ceil(col("size") / _SEED_TILE))
        tiles = members.select("set_id", xxhash64("node", salt).alias("tile"))
        return self._compare(tiles, sets, best_only=True)

    def all_pairs(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return cross-component candidate pairs that share a leaf and may meet the threshold."""
        frontier = _assign_root_nodes(sets, range(self.trees))
        leaves = []
        is_small = col("outsiders") <= self.leaf_size
        for remaining_rounds in reversed(range(self.counts)):
            members, max_outsiders = self._descend(frontier, scratch)
            if not remaining_rounds or max_outsiders <= self.leaf_size:
                leaves.append(members)
                break
            members = scratch.save(members)
            leaves.append(members.filter(is_small))
            large_nodes_by_set = members.filter(~is_small).groupBy("set_id")
            frontier = sets.join(
                large_nodes_by_set.agg(collect_list("node").alias("nodes")), "set_id"
            )
        tiles = explode(self._tiles()).alias("tile")
        return self._compare(
            reduce(DataFrame.union, leaves).select("set_id", tiles), sets
        )

    def _descend(self, frontier: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
        """Expand the frontier; return members of multi-component nodes and the max ``outsiders``."""
        assignments = runtime.map_batches(
            frontier.select("set_id", "component", "nodes", "tokens"),
            self._branch,
            "set_id long, component long, node long",
        )
        component_counts = assignments.groupBy("node", "component").count()
        node_stats = component_counts.groupBy("node").agg(
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            max_by("component", "count").alias("largest"),
        )
        mixed_nodes, metrics = scratch.save_measured(
            node_stats.filter(col("outsiders") > 0),
            rows=count("*"),
            most=F.max("outsiders"),
        )
        return (
            assignments.join(with_join_hint(mixed_nodes, metrics["rows"]), "node"),
            metrics["most"] or 0,
        )

    def _branch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minhashes = shingles.to_minhash_matrix(batch["tokens"])
            row_indices = arrays.group_indices(
                batch["nodes"].value_lengths().to_numpy()
            )
            nodes = batch["nodes"].flatten().to_numpy()
            for _ in range(_LEVELS_PER_COUNT):
                node_hashes = arrays.mix64(nodes)
                child_counts = (1 / self.threshold + node_hashes / 2.0**64).astype(
                    np.int64
                )
                row_indices = np.repeat(row_indices, child_counts)
                child_indices = arrays.concat_ranges(0, child_counts).astype(np.uint64)
                child_hashes = arrays.mix64(
                    np.repeat(node_hashes, child_counts) + child_indices
                )
                nodes = arrays.mix64(
                    child_hashes
                    ^ minhashes[
                        row_indices, child_hashes % np.uint64(shingles.NUM_MINHASHES)
                    ]
                )
            assignments = batch.select(["set_id", "component"]).take(row_indices)
            yield assignments.append_column("node", pa.array(nodes.view(np.int64)))

    def _tiles(self) -> Column:
        """Return a member's tile ids, such that every cross-component pair in a node shares a tile."""
        member_hash = xxhash64("node", "set_id")
        in_largest = col("component") == col("largest")
        num_outer_blocks = ceil(col("outsiders") / self.leaf_size)
        num_inner_blocks = ceil((col("size") - col("outsiders")) / self.leaf_size)
        inner_block = num_outer_blocks + pmod(member_hash, num_inner_blocks)
        block = when(in_largest, inner_block).otherwise(
            pmod(member_hash, num_outer_blocks)
        )
        last_block = (
            when(in_largest, num_outer_blocks).otherwise(
                num_outer_blocks + num_inner_blocks
            )
            - 1
        )
        # Skip pairing a block with itself: its tiles with other blocks already cover those pairs.
        other_blocks = array_remove(sequence(lit(0).cast("long"), last_block), block)
        block_pairs = transform(
            other_blocks, lambda other: sort_array(array(block, other))
        )
        return transform(block_pairs, lambda pair: xxhash64("node", pair))

    def _compare(
        self, tiles: DataFrame, sets: DataFrame, best_only: bool = False
    ) -> DataFrame:
        member = struct("set_id", "component", "n_shingles", "tokens", "parities")
        by_tile = tiles.join(sets, "set_id").groupBy("tile")
        tile_members = by_tile.agg(collect_list(member).alias("sets"))

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._plausible_pairs(batch, best_only)

        return runtime.map_batches(
            tile_members, compare_tiles, "one long, other long"
        ).distinct()

    def _plausible_pairs(
        self, batch: pa.RecordBatch, best_only: bool
    ) -> Iterator[pa.RecordBatch]:
        members = batch["sets"].flatten()
        tile_sizes = batch["sets"].value_lengths().to_numpy()
        set_ids = members.field("set_id").to_numpy()
        sketches = shingles.read_sketches(members)
        tile_indices = arrays.group_indices(tile_sizes)
        # Compare each set with the sets in preceding components; component order varies by tile.
        sort_keys = arrays.mix64(
            members.field("component").to_numpy()
            ^ batch["tile"].to_numpy()[tile_indices]
        )
        order = np.lexsort((sort_keys, tile_indices))
        tile_starts = arrays.sizes_to_offsets(tile_sizes)[tile_indices]
        is_component_start = arrays.mark_run_starts(tile_indices, sort_keys[order])
        pair_counts = (
            np.maximum.accumulate(np.arange(len(order)) * is_component_start)
            - tile_starts
        )
        for chunk in arrays.chunk_by_cost(pair_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(order[chunk], pair_counts[chunk])
            right = order[arrays.concat_ranges(tile_starts[chunk], pair_counts[chunk])]
            is_candidate = sketches.similarity_bound(left, right) >= self.threshold
            left = left[is_candidate]
            right = right[is_candidate]
            match_counts = sketches.agreements(left, right)
            selected = np.flatnonzero(match_counts >= self.least_agreement)
            if best_only:
                selected = selected[
                    np.lexsort((-match_counts[selected], left[selected]))
                ]
                selected = selected[arrays.mark_run_starts(left[selected])]
            pair_ids = set_ids[left[selected]], set_ids[right[selected]]
            yield pa.record_batch(
                {"one": np.minimum(*pair_ids), "other": np.maximum(*pair_ids)}
            )


def _assign_root_nodes(sets: DataFrame, tree_ids: range) -> DataFrame:
    return sets.withColumn("nodes", lit(list(tree_ids)).cast("array<long>"))
