"""Credits sorted into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cast import HEADER_TITLE_ID


def judged_credits(credits: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """One row per credit with ``copies``, the rows behind it, and ``problem``, null for a clean credit.

    Categories are compared without case and outer spaces.  Repeats are counted
    before the ids are looked up, so they are looked up once.
    """
    category = F.lower(F.trim("category")).alias("category")
    rows = credits.select("title_id", "ordering", "person_id", category)
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    known_title = titles.select("title_id").distinct().withColumn("_title", F.lit(True))
    known_person = people.select("person_id").distinct().withColumn("_person", F.lit(True))
    problem = (
        F.when(F.col("title_id") == HEADER_TITLE_ID, "header")
        .when(F.col("_title").isNull(), "unknown title")
        .when(F.col("_person").isNull(), "unknown person")
    )
    rows = rows.join(known_title, "title_id", "left").join(known_person, "person_id", "left")
    return rows.select("title_id", "ordering", "person_id", "category", "copies", problem.alias("problem"))


def write_clean_credits(credits: DataFrame, titles: DataFrame, people: DataFrame, folder: str) -> DataFrame:
    """Write clean credits to ``folder/table=clean`` and the others to ``folder/table=quarantine``; return both.

    One pass writes the two tables.  An existing folder is never replaced.
    """
    judged = judged_credits(credits, titles, people)
    table = F.when(F.col("problem").isNull(), "clean").otherwise("quarantine")
    judged.withColumn("table", table).write.partitionBy("table").parquet(folder)
    return judged.sparkSession.read.schema(judged.schema).parquet(folder).select(judged.columns)
