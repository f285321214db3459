"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents, in shuffled order, at a speed proportional
to its weight. A document's virtual finish time is the number of tokens its
source has sent by then, divided by the source's weight. Merging all sources
by that time and stopping when the token budget is used up gives each source
its share. A source that runs out earlier leaves its share to the others.

The time at which the budget is used up follows from the sources' totals
alone, so the cut is a filter, not a running total over one global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrcraft.llm.text import count_spaced_words

# Documents of one source are counted up in this many parts at once, so that a
# source with most of the corpus is not one task.
_PARTS = 4096


def source_targets(sizes: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Tokens to take from each source.

    ``sizes`` has one row per source with ``source_size`` and ``weight``. The
    budget, ``share`` times all sizes, is split by weight; no target exceeds
    ``max_repeats`` times its source's size, and what is left over goes to the
    other sources by weight. Adds ``target`` (double).

    A source reaches its limit at the virtual time limit / weight. It is
    exhausted if the budget lasts until then: what all sources have sent by
    that time is the limits of those exhausted no later, plus time x weight of
    the rest.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    all_sources = Window.partitionBy()
    sooner = Window.orderBy("_full_at")
    exhausted = F.col("_exhausted")
    return (
        sizes.withColumn("_limit", limit)
        .withColumn("_full_at", F.col("_limit") / F.col("weight"))
        .withColumn("_budget", F.sum("source_size").over(all_sources) * F.lit(float(share)))
        .withColumn(
            "_exhausted",
            F.sum("_limit").over(sooner)
            + F.col("_full_at") * (F.sum("weight").over(all_sources) - F.sum("weight").over(sooner))
            <= F.col("_budget"),
        )
        .withColumn("_left", F.col("_budget") - F.sum(F.when(exhausted, F.col("_limit")).otherwise(0.0)).over(all_sources))
        .withColumn("_sharing", F.sum(F.when(exhausted, 0).otherwise(F.col("weight"))).over(all_sources))
        .withColumn(
            "target",
            F.when(exhausted, F.col("_limit")).otherwise(F.col("_left") * F.col("weight") / F.nullif("_sharing", F.lit(0))),
        )
        .drop("_limit", "_full_at", "_budget", "_exhausted", "_left", "_sharing")
    )


def schedule(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2, seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """How often the mix takes each document, and when.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources in code-point
    order, null last, get the ``weights`` in turn. Adds to every row ``size``
    (words between white space, or the given column), ``source_size``,
    ``target`` (tokens to take from its source), ``copies`` (0 to
    ``max_repeats``) and ``virtual_time`` (0 to 1 for a first copy that is
    taken; later copies follow 1 / ``copies``-wise in the source's next pass).
    Columns of these names are replaced. A null text has size 0. The order
    depends on ids and texts only, so reruns agree. No rows give no rows.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    # A plain key for null sources keeps the joins below ordinary equi-joins.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized = docs.withColumns({
        "size": count_spaced_words(F.col("text")) if size is None else size,
        "_order": order, "_part": F.pmod(order, F.lit(_PARTS)), "_source": key,
    }).drop("source_size", "target", "copies", "virtual_time")
    parts = sized.groupBy("_source", "_part").agg(F.sum("size").alias("_part_size"))
    totals = parts.groupBy("_source").agg(F.sum("_part_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("_source") == "", "_source")) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (turn % len(weights) + 1).cast("int"))
    targets = source_targets(totals.withColumn("weight", weight), share, max_repeats).drop("weight")
    earlier_parts = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_part_size").over(earlier_parts), F.lit(0))).drop("_part_size")
    earlier = (
        Window.partitionBy("_source", "_part").orderBy("_order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Measured at the document's middle, the cut rounds to the nearer side.
    middle = F.col("_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2
    return (
        sized.join(starts.join(targets, "_source"), ["_source", "_part"])
        .withColumn("_middle", middle)
        .withColumn("copies", sum(
            (F.col("_middle") + n * F.col("source_size") <= F.col("target")).cast("int") for n in range(max_repeats)
        ))
        .withColumn("virtual_time", F.coalesce(F.col("_middle") / F.nullif("target", F.lit(0.0)), F.lit(0.0)))
        .drop("_source", "_part", "_order", "_start", "_middle")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``schedule`` takes it, in
    the order of virtual time. Returns the columns of ``docs``."""
    planned = schedule(
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), "doc_id", "text", "source"), **options
    )
    passes = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return (
        planned.where("copies > 0")
        .select("document", "virtual_time", (F.col("source_size") / F.greatest("target", F.lit(1.0))).alias("_pass"), passes.alias("_copy"))
        .orderBy(F.col("virtual_time") + F.col("_copy") * F.col("_pass"))
        .select("document.*")
    )
