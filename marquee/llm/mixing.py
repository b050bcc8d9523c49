"""Mix sources to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight, but
never more than ``max_epochs`` passes over its own words.  What the capped
sources leave over is shared among the others by weight until nobody exceeds
the cap.  The solution has one water level L: ``target = min(cap, L * weight)``,
which a running sum over the sources, ordered by the level at which each one
reaches its cap, finds without iterating.

A source repeated 2.3 times gives every document twice and a seeded 30 % of
its words once more.  Documents are put in the order of a seeded hash, and the
extra pass takes those up to a cut-off, chosen per source so that the words
taken meet the target within about one document.  The decision for a document
depends only on its own hash and one row of its source, so texts are never
shuffled and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import maybe_broadcast
from marquee.session import shared_root

SLICE_BITS = 12
_HASH_BITS = 63


def cycled_weights(sources: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """Give the distinct sources the weights in turn, by code point, null last."""
    # One row per source, so a single task orders few rows.
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sources.select(source)
        .distinct()
        .withColumn("weight", F.element_at(turn, (place % len(weights) + 1).cast("int")))
    )


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table with one row per source, its ``source_size`` and ``weight``.

    The targets add up to all words, unless every source is capped.  A source
    without words or without a positive weight has target 0.
    """
    cap = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(0.0)
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    # One row per source: the running sums fit one task.
    everyone = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.orderBy("_full_at", "_cap", "_weight")
    filled = by_level.rowsBetween(Window.unboundedPreceding, -1)
    open_ = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everyone) - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0))
    ) / F.nullif(F.sum("_weight").over(open_), F.lit(0.0))
    whole = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_weight", weight)
        .withColumn("_full_at", F.coalesce(F.col("_cap") / F.nullif("_weight", F.lit(0.0)), F.lit(0.0)))
        .withColumn("_level", level)
        .withColumn(
            "_level",
            F.first(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level")), ignorenulls=True).over(whole),
        )
        .withColumn("target", F.coalesce(F.least("_cap", F.col("_level") * F.col("_weight")), F.col("_cap")))
        .drop("_cap", "_weight", "_full_at", "_level")
    )


def document_hash(key: Column, size: Column, seed: int) -> Column:
    """Place of a document in its source's seeded order: 63 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, size), 1)


def source_plan(sizes: DataFrame, weights: DataFrame, max_epochs: float, seed: int) -> DataFrame:
    """One row per source: its size, target, whole passes and the cut-off of the partial pass.

    ``sizes`` has ``key``, ``source`` and ``size`` of every document and is read
    several times.  Each source's order is cut into 4096 slices whose sizes are
    summed first; only the slice in which the target falls is then sorted.
    """
    placed = sizes.select("source", "size", document_hash(F.col("key"), F.col("size"), seed).alias("place"))
    placed = placed.withColumn("slice", F.shiftright("place", _HASH_BITS - SLICE_BITS))
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    per_source = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    same = per_source["source"].eqNullSafe(weights["source"])
    targets = water_fill(per_source.join(weights, same, "left").drop(weights["source"]), max_epochs)
    passes = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    targets = (
        targets.withColumn("passes", F.floor(passes))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .drop("weight")
    )

    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = slices.withColumn("ahead", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    mine = ahead["source"].eqNullSafe(targets["source"])
    split = (
        ahead.join(targets, mine)
        .where((F.col("ahead") <= F.col("rest")) & (F.col("rest") < F.col("ahead") + F.col("slice_size")))
        .select(ahead["source"], "slice", "ahead", "rest")
    )
    inside = placed.join(
        split.withColumnsRenamed({"source": "_source", "slice": "_slice"}),
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")),
    )
    # Documents with the same place stand or fall together.
    order = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    taken = F.col("ahead") + F.sum("size").over(order)
    cuts = (
        inside.groupBy("source", "place", "ahead", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("_off", F.abs(taken - F.col("rest")))
        .withColumn("_none", F.col("rest") - F.col("ahead"))
        .groupBy(F.col("source").alias("_source"))
        .agg(
            F.min(F.struct("_off", "place")).alias("best"),
            F.min("_none").alias("none"),
            F.min("place").alias("first"),
        )
        # Taking nothing from the slice may come closer than taking its first document.
        .select("_source", F.when(F.col("none") < F.col("best._off"), F.col("first") - 1)
                .otherwise(F.col("best.place")).alias("cut_off"))
    )
    return (
        targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", "target", "passes", F.coalesce("cut_off", F.lit(-1)).alias("cut_off"))
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame | None = None,
    *,
    cycle: list[float] | None = None,
    key: str = "doc_id",
    source: str = "source",
    max_epochs: float = 3.0,
    seed: int = 20240301,
) -> DataFrame:
    """Say how often the mix takes each document.

    ``size`` measures a document (its words, say).  ``weights`` has one row per
    source with columns ``source`` and ``weight``; instead, ``cycle`` gives the
    sources weights in turn by code point.  Returns the columns of ``docs`` and
    ``mix_size``, ``mix_source_size``, ``mix_target`` (the source's) and
    ``mix_copies``, 0 for documents left out.

    A null source is a source of its own.  A null size counts as 0; documents
    of size 0 are taken like others but add nothing.  Rows that repeat a key
    and size are taken equally often.  An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    measured = F.coalesce(size.cast("long"), F.lit(0).cast("long"))
    # Sizes need the whole texts: measure once, then work on the narrow table.
    sizes = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), measured.alias("size")
    ).checkpoint()
    if weights is None:
        weights = cycled_weights(sizes, cycle or [1.0])
    plan = source_plan(sizes, weights, max_epochs, seed).select(
        F.col("source").alias("_mix_source"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        F.col("passes").alias("_mix_passes"),
        F.col("cut_off").alias("_mix_cut_off"),
    )
    plan = plan.checkpoint()
    joined = docs.withColumn("mix_size", measured).join(
        maybe_broadcast(plan, plan.count()), F.col(source).eqNullSafe(F.col("_mix_source")), "left"
    )
    extra = document_hash(F.col(key), F.col("mix_size"), seed) <= F.col("_mix_cut_off")
    return joined.withColumn("mix_copies", (F.col("_mix_passes") + extra.cast("int")).cast("int")).drop(
        "_mix_source", "_mix_passes", "_mix_cut_off"
    )
