"""The vote log's window folders compacted into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tsv import read_vote_log


def compact_vote_log(spark: SparkSession, log: str, folder: str, files_per_day: int = 4) -> tuple[DataFrame, DataFrame]:
    """Write the log as ``folder/votes``, split by day, and return it with the list of windows written twice.

    A job restarted at the wrong moment logs a window again, and each of its lines
    then stands there an even number of times.  Half the copies of such a window are
    kept, and its label is listed in ``folder/repeated_windows``.  All other lines
    stay, repeats included.  The log itself is only read.
    """
    columns = ["title_id", "score", "minute", "window_label"]
    lines = read_vote_log(spark, log).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    even = lines.groupBy("window_label").agg(F.bool_and(F.col("copies") % 2 == 0).alias("twice"))
    even.where("twice").select("window_label").write.parquet(f"{folder}/repeated_windows")
    repeated = spark.read.schema("window_label string").parquet(f"{folder}/repeated_windows")

    lines = lines.join(repeated.withColumn("_twice", F.lit(True)), "window_label", "left")
    kept = F.when(F.col("_twice"), F.expr("copies div 2")).otherwise(F.col("copies"))
    rows = lines.select(*columns, F.explode(F.sequence(F.lit(1), kept)).alias("_copy")).drop("_copy")
    rows = rows.withColumn("day", F.substring("window_label", 1, 10))
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(writers, "day", F.pmod(F.xxhash64("window_label"), F.lit(files_per_day)))
    rows.write.partitionBy("day").parquet(f"{folder}/votes")
    return spark.read.schema(rows.schema).parquet(f"{folder}/votes").select(columns), repeated
