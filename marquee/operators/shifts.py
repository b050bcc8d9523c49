"""Days on which a title's votes differ from those it had before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import utc_day


def score_shifts(votes: DataFrame) -> DataFrame:
    """Each title's mean score of a day beside that of all its earlier votes.

    Votes without a title or with a score outside 1 to 10 don't count, and a
    repeated delivery counts once.  ``shift`` is the difference of the means in
    standard errors of the day's mean; null without earlier votes or if these were
    all equal.  Votes are added up by day first, so a title has one row per day
    in the window however many votes it gets.
    """
    counted = votes.where(F.col("title_id").isNotNull() & F.col("score").between(1, 10))
    counted = counted.select("vote_id", "title_id", "score", utc_day("received_at").alias("day")).dropDuplicates(["vote_id"])
    days = counted.groupBy("title_id", "day").agg(
        F.count(F.lit(1)).alias("votes"),
        F.sum("score").alias("total"),
        F.sum(F.col("score") * F.col("score")).alias("squares"),
        F.min("score").alias("least"),
        F.max("score").alias("most"),
    )
    before = Window.partitionBy("title_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    n, total = F.sum("votes").over(before), F.sum("total").over(before)
    days = days.select(
        "title_id",
        "day",
        "votes",
        (F.col("total") / F.col("votes")).alias("mean_score"),
        F.coalesce(n, F.lit(0)).alias("earlier_votes"),
        (total / n).alias("earlier_mean"),
        (F.sum("squares").over(before) / n - (total / n) * (total / n)).alias("_variance"),
        (F.min("least").over(before) < F.max("most").over(before)).alias("_varied"),
    )
    shift = (F.col("mean_score") - F.col("earlier_mean")) * F.sqrt("votes") / F.sqrt("_variance")
    return days.withColumn("shift", F.when(F.col("_varied"), shift)).drop("_variance", "_varied")
