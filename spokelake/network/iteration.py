"""Iteration helpers for the graph jobs: message passing and graph contraction."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stack,
    when,
)

from spokelake.operators.lookups import fits_broadcast, apply_join_hint
from spokelake.sources.scratch import Scratch


class Edges:
    """Materialized edges from ``station_id`` to ``next_station_id``, with a self-loop per station.

    The self-loops keep every station in the iteration state, and their count bounds its size.
    """

    def __init__(self, edges: DataFrame, scratch: Scratch) -> None:
        is_self_loop = col("station_id") == col("next_station_id")
        self._table, self._counts = scratch.save_measured(
            edges, edges=count("*"), loops=count_if(is_self_loop)
        )

    def leaving(self, state: DataFrame) -> DataFrame:
        """Join ``state``, which has at most one row per station, to each station's outgoing edges.

        Edges far outnumber stations. If they are too large to broadcast, the state is broadcast
        instead, so the edges are shuffled only when neither side fits.
        """
        if fits_broadcast(self._table, self._counts["edges"]):
            return state.join(broadcast(self._table), "station_id")
        return self._table.join(
            apply_join_hint(state, self._counts["loops"]), "station_id"
        )


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    not_converged: Column,
    steps_per_checkpoint: int,
    scratch: Scratch,
) -> DataFrame:
    """Apply ``step`` while the aggregate ``not_converged`` is true for the checkpointed state.

    Steps between checkpoints run as one job, so ``step`` should read its input only once.
    """
    while True:
        for _ in range(steps_per_checkpoint):
            state = step(state)
        state, metrics = scratch.save_measured(state, unsettled=not_converged)
        if not metrics["unsettled"]:
            return state


def build_station_links(trips: DataFrame) -> DataFrame:
    """Build a symmetric edge list of ``node`` and ``neighbour``, weighted by ``trips``.

    A trip with only one known endpoint becomes a zero-weight self-loop, so every station appears
    as a node.
    """
    start = col("start_station_id")
    end = col("end_station_id")
    weight = when(start.isNotNull() & end.isNotNull(), col("count")).otherwise(0)
    src = coalesce(start, end)
    dst = coalesce(end, start)
    both_directions = stack(lit(2), src, dst, dst, src).alias("node", "neighbour")
    return (
        trips.groupBy(start, end)
        .count()
        .select(both_directions, weight.alias("trips"))
        .filter(col("node").isNotNull())
        .groupBy("node", "neighbour")
        .agg(F.sum("trips").alias("trips"))
    )


def merge_nodes(
    links: DataFrame,
    choose_moves: Callable[[DataFrame, int], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Contract the graph until no moves remain, and return each station's ``group``.

    ``choose_moves`` takes the links between the current groups and the iteration number, and
    returns the ``target`` label of each ``node`` to move. The graph shrinks with every iteration.
    """
    members = (
        links.select("node").distinct().select(col("node").alias("station_id"), "node")
    )
    for iteration in itertools.count():
        moves, move_count = scratch.save_counted(choose_moves(links, iteration))
        if move_count == 0:
            break
        members = _relabel(members, "node", moves)
        merged = _relabel(_relabel(links, "node", moves), "neighbour", moves)
        links = scratch.save(
            merged.groupBy("node", "neighbour").agg(F.sum("trips").alias("trips"))
        )
    return scratch.save(members.withColumnRenamed("node", "group"))


def _relabel(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    joined = df.join(moves.select(col("node").alias(column), "target"), column, "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")
