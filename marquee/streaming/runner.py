"""Running streaming queries and reading what they wrote.

Two sink shapes cover every vote stream:

* append-only rows (parsed votes, enriched votes, the vote log, the raw
  archive) go to Spark's file sink, which records committed files in its own
  log, so a retried micro-batch is never written twice;
* aggregates run in update mode and every micro-batch's changed rows are
  written to ``<path>/batch=<id>`` by ``foreachBatch``.  A retried batch
  overwrites its own folder, so writes are idempotent, and the current table
  is the newest row per key (``latest_rows``).

Progress and aggregation state live in a checkpoint folder per query, so a
stopped or failed query restarts where it left off.  A new query splits its
state into ``state_partitions`` parts (by default one per core of the
cluster); a restarted query keeps the split recorded in its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.session import DEFAULT_CONF, temporary_conf
from marquee.sources import files

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore"

BATCH_COL = "batch"

# Rows that one task merges when the current table of a sink is read.
ROWS_PER_TASK = 500_000

# Process everything available now, in as many micro-batches as the source
# options ask for, then stop.  Live jobs pass e.g. {"processingTime": "60 seconds"}.
AVAILABLE_NOW = {"availableNow": True}


def start_with_state_partitions(
    spark: SparkSession, writer, state_partitions: int | None, path: str | None = None
) -> StreamingQuery:
    """Start ``writer`` with its state split into ``state_partitions`` parts (default: one per core).

    State goes to RocksDB, which keeps it on disk, unless the session names a state store of its own.
    """
    settings = {SHUFFLE_PARTITIONS: str(state_partitions or spark.sparkContext.defaultParallelism)}
    if spark.conf.get(f"{STATE_STORE}.providerClass", None) is None:
        settings |= {key: value for key, value in DEFAULT_CONF.items() if key.startswith(STATE_STORE)}
    with ExitStack() as held:
        for key, value in settings.items():
            held.enter_context(temporary_conf(spark, key, value))
        return writer.start(path) if path else writer.start()


def wait(query: StreamingQuery) -> StreamingQuery:
    """Block until ``query`` stops; re-raise its failure if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query


def wait_all(queries: list[StreamingQuery]) -> None:
    """Block until all queries stop; when one fails, stop the others and raise its failure."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                if query.exception() is not None:
                    wait(query)
                query.awaitTermination(1)
        for query in queries:
            wait(query)
    finally:
        for query in queries:
            query.stop()


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    trigger: dict | None = None,
    options: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start an append-only stream into the exactly-once file sink."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .options(**(options or {}))
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return start_with_state_partitions(stream.sparkSession, writer, state_partitions, path)


def upsert_batches(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start an update-mode aggregate whose changed rows land in ``path/batch=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if name:
        writer = writer.queryName(name)
    return start_with_state_partitions(stream.sparkSession, writer, state_partitions)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], like: DataFrame) -> DataFrame:
    """The current table of an update-mode sink: the newest row for each key.

    Rows are dealt by the last key alone, so joins and windows on it need no
    further shuffle, to more tasks the more rows there are.  ``like`` supplies
    the schema when nothing has been written yet.
    """
    if not files.exists(spark, path):
        return spark.createDataFrame([], like.schema)
    with files.listing_tasks_per_core(spark):
        rows = spark.read.parquet(path)
    tasks = rows.count() // ROWS_PER_TASK + 1
    if tasks > spark.sparkContext.defaultParallelism:
        rows = rows.repartition(max(tasks, int(spark.conf.get(SHUFFLE_PARTITIONS))), keys[-1])
    else:
        rows = rows.repartition(keys[-1])
    values = [c for c in like.columns if c not in keys]
    # Column by column: numbers and times are merged in a hash table, a struct of them only by sorting.
    newest = rows.groupBy(*keys).agg(*[F.max_by(c, BATCH_COL).alias(c) for c in values])
    return newest.select(*like.columns)


def compact(spark: SparkSession, path: str, keys: Sequence[str], like: DataFrame, target: str) -> DataFrame:
    """Write the current table of an update-mode sink as one Parquet table at ``target``.

    Readers of ``target`` no longer merge every batch folder; the sink keeps
    appending batches to ``path`` and can be compacted again later.
    """
    latest_rows(spark, path, keys, like).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
