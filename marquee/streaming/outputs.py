"""Where live vote jobs write, and how their outputs are read back.

Every run of a job gets its own output and checkpoint folder under the
shared working folder; restarting with the same folders resumes the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.session import work_dir
from marquee.sources.tsv import tsv_line
from marquee.streaming import runner
from marquee.streaming import votes as live

LOG_WINDOW = 300


@dataclass
class RunFolders:
    """Output and checkpoint folders of one run of a streaming job."""

    out: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> RunFolders:
        base = work_dir(spark, job)
        return cls(f"{base}/out", f"{base}/checkpoint")


def materialize(spark: SparkSession, job: str, aggregate: DataFrame, keys: list[str]) -> DataFrame:
    """Run an aggregate stream to completion and return its current table."""
    run = RunFolders.fresh(spark, job)
    runner.wait(runner.upsert_batches(aggregate, run.out, run.checkpoint))
    return runner.latest_rows(spark, run.out, keys, aggregate)


def append_rows(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    """Run an append-only stream into Parquet and return what it wrote."""
    run = RunFolders.fresh(spark, job)
    runner.wait(runner.append_files(rows, run.out, run.checkpoint))
    return spark.read.parquet(run.out)


def archive_folder(spark: SparkSession, lines: DataFrame, run: RunFolders) -> None:
    """Append every raw line, unchanged, as text files in one archive folder."""
    runner.wait(runner.append_files(lines.select(F.col("line").alias("value")), run.out, run.checkpoint,
                                    fmt="text", options={"lineSep": "\n"}))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived raw lines, byte for byte."""
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def start_log_stream(votes: DataFrame, run: RunFolders, length_seconds: int = LOG_WINDOW,
                     trigger: dict | None = None, spread: int = 1, name: str | None = None) -> StreamingQuery:
    """Log (enriched) votes into one folder per tumbling window of arrival time.

    Lines are headerless 'title_id<TAB>score<TAB>minute'; the file sink's commit
    log makes the append exactly-once across restarts.  Each window's lines
    are written by ``spread`` tasks (one file each): 1 keeps replays of long
    histories at one file per window, while a live job whose micro-batches
    cover one or two windows raises it to keep its writers parallel.
    """
    rows = live.log_rows(votes, length_seconds)
    lines = rows.select(tsv_line(rows.select("title_id", "score", "minute")).alias("value"), "window_label")
    salt = F.pmod(F.xxhash64("value"), F.lit(spread))
    writers = int(votes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.repartition(writers, F.col("window_label"), salt)
    return runner.append_files(lines, run.out, run.checkpoint, fmt="text",
                               partition_by=["window_label"], trigger=trigger,
                               options={"lineSep": "\n"}, name=name)


def write_log_stream(votes: DataFrame, run: RunFolders, length_seconds: int = LOG_WINDOW,
                     trigger: dict | None = None, spread: int = 1) -> None:
    """Run ``start_log_stream`` until everything available is logged."""
    runner.wait(start_log_stream(votes, run, length_seconds, trigger, spread))
