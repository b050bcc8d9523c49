"""Rankings that stay distributed.

A ``row_number()`` over a window with no partition (a global rank) moves every
row into a single task, and one over a heavily skewed partition (one person
holding a third of the credits) does the same for that group.  The helpers
here number rows from a range-partitioned sort instead:

1. ``orderBy`` range-partitions and sorts the rows on the full ordering key,
   so a hot group is spread over many partitions like any other range;
2. ``monotonically_increasing_id`` records, for every row, its partition and
   its position inside it (partition index in the upper bits);
3. the sorted, numbered rows are checkpointed to the shared folder, which fixes
   partitions and positions for the rest of the job;
4. a small table of row counts per partition (and group) gives each partition
   its offset, and ``rank = offset + position + 1``.

Only that small table goes through a single-partition window; its size is
bounded by the number of partitions (global rank) or by partitions plus groups
(rank within groups).  Top-k helpers rely on ``TakeOrderedAndProject`` and
``WindowGroupLimit``, which keep only k rows per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_root

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _numbered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    shared_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    fixed = sorted_rows.checkpoint(eager=True)
    return fixed.withColumn("_part", F.shiftright("_rid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK))
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the rank to
    be deterministic.
    """
    numbered = _numbered(df, order)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data: a size bound known in advance.
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int")).drop(
        "_rid", "_part", "_pos", "_offset"
    )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "i",
) -> DataFrame:
    """Number rows 1..N inside each group of ``keys`` following ``order``.

    Equivalent to ``row_number().over(Window.partitionBy(keys).orderBy(order))``
    but a hot group is numbered by many tasks: rows are range-sorted on
    (keys, order), and each (partition, group) segment gets the count of the
    group's rows in earlier partitions as its offset.
    """
    key_cols = [F.col(k) for k in keys]
    numbered = _numbered(df, [*key_cols, *order])
    segments = numbered.groupBy("_part", *keys).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        "_part", *keys, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    ranked = numbered.join(offsets, ["_part", *keys])
    position = F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    return ranked.withColumn(rank_col, position.cast("int")).drop(
        "_rid", "_part", "_pos", "_first", "_offset"
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps its
    own k best rows, so only k rows per task reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    # At most k rows: a single-partition window over them is bounded by k.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Rows ranked 1..k inside each group of ``keys``.

    With ``dense=True`` rows that tie on the whole ``order`` share a rank, so
    repeated rows of one item fill a single slot.  Either way the filter on the
    rank lets Spark insert a partial ``WindowGroupLimit`` before the shuffle,
    so even a hot group sends at most k ranks per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("int")).where(F.col(rank_col) <= k)
