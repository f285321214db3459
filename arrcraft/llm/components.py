"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcraft.session import cut_lineage

_EDGES_PER_TASK = 100_000


def _relinked(edges: DataFrame, towards: DataFrame, tasks: int) -> DataFrame:
    """Each edge's far end, linked to the smallest neighbour of its near end.
    The minima are aggregated before the join, so no task ever holds all
    neighbours of a hub."""
    nearest = towards.groupBy("src").agg(F.min("dst").alias("nearest"))
    return edges.join(nearest, "src").coalesce(tasks)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    every node of the undirected ``edges`` (``src``, ``dst``).

    Alternates two steps until nothing changes: link larger neighbours to the
    smallest one, then smaller ones. Both keep the graph connected, and it ends
    as one star per component after a number of rounds that grows with the
    logarithm of the node count. Every round is checkpointed. Its tasks are as
    many as the edges need: each one writes files of its own in every shuffle,
    which for a small graph take more disk than the edges."""
    stars = cut_lineage(
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                stars.select("dst", "dst").distinct()
            )
        before = state
        tasks = max(1 + state[0] // _EDGES_PER_TASK, edges.sparkSession.sparkContext.defaultParallelism)
        stars = stars.coalesce(tasks)
        both = stars.union(stars.select("dst", "src"))
        larger = (
            _relinked(both, both, tasks).where("dst > src")
            .select(F.col("dst").alias("src"), F.least("nearest", "src").alias("dst")).distinct().coalesce(tasks)
        )
        smaller = _relinked(larger, larger, tasks)
        stars = cut_lineage(
            smaller.select("src", F.col("nearest").alias("dst"))
            .union(smaller.where("dst <> nearest").select("dst", "nearest")).distinct().coalesce(tasks)
        )
