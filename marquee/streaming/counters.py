"""A stored table of counters that a stream adds to, batch by batch.

Rows are dealt into ranges by the hash of their title.  A batch merges its counts
into the ranges that it touches and writes them as version ``batch``; the other
ranges stay where they are.  A range's rows are those of its newest version, so
every key is stored once.  A retried batch starts from the versions before it and
overwrites its own, so it adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import files

RANGES = 64
SCHEMA = "title_id string, score double, votes long"


def _versions(spark: SparkSession, root: str) -> dict[int, list[int]]:
    """The ranges held by each complete version."""
    found = {}
    for name in files.list_folders(spark, root):
        folder = f"{root}/{name}"
        if files.exists(spark, f"{folder}/_SUCCESS"):
            found[int(name.removeprefix("version="))] = [
                int(part.removeprefix("range=")) for part in files.list_folders(spark, folder)
            ]
    return found


def _newest(versions: dict[int, list[int]], before: int | None = None) -> dict[int, int]:
    """The newest version of each range, of those ``before`` a batch."""
    return {part: version for version in sorted(versions) if before is None or version < before for part in versions[version]}


def _read(spark: SparkSession, root: str, newest: dict[int, int]) -> DataFrame:
    paths = [f"{root}/version={version}/range={part}" for part, version in newest.items()]
    return spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)


def add_counts(counts: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch of ``title_id``, ``score`` and ``votes`` to the counters under ``root``.

    Versions that no range needs any more are deleted, except for the last one
    before this batch, which a retry starts from.
    """
    spark = counts.sparkSession
    part = F.pmod(F.xxhash64("title_id"), F.lit(RANGES)).cast("int")
    counts = counts.persist()
    touched = {row[0] for row in counts.select(part).distinct().collect()}
    versions = _versions(spark, root)
    known = {p: version for p, version in _newest(versions, batch_id).items() if p in touched}
    merged = _read(spark, root, known).unionByName(counts).groupBy("title_id", "score").agg(F.sum("votes").alias("votes"))
    merged = merged.withColumn("range", part).repartition("range")
    merged.write.mode("overwrite").partitionBy("range").parquet(f"{root}/version={batch_id}")
    counts.unpersist()
    needed = {*_newest(versions, batch_id).values(), *_newest(versions | {batch_id: sorted(touched)}).values(), batch_id}
    for version in versions.keys() - needed:
        files.remove_own_folder(spark, f"{root}/version={version}")


def read_counters(spark: SparkSession, root: str) -> DataFrame:
    """The counters as of the last complete batch, one row per title and score."""
    return _read(spark, root, _newest(_versions(spark, root)))
