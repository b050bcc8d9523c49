"""Access to the catalogue tables stored as Parquet under one root folder.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import files

CATALOGUE_TABLES = (
    "titles",
    "people",
    "credits",
    "ratings",
    "votes",
    "vote_log",
    "vote_feed",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one catalogue table."""
    return spark.read.parquet(table_path(root, name))


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """Path that the file stream source accepts for a table.

    A table stored as a single Parquet file is addressed through a glob that
    matches only itself, since the stream source requires a folder or a glob.
    """
    path = table_path(root, name)
    if files.is_folder(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


# Files per micro-batch when a stored table is replayed as a stream: bounds the
# size of each batch (and of its state update) however large the table is.
REPLAY_FILES_PER_TRIGGER = 256
# Input per micro-batch of replays that aggregate: what a task holds does not grow with the table.
REPLAY_BYTES_PER_TRIGGER = 128 << 20


def read_table_stream(
    spark: SparkSession,
    root: str,
    name: str,
    files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a catalogue table, replayable from its files.

    A micro-batch has ``files_per_trigger`` files or, if given, files of
    ``bytes_per_trigger`` together, one at least.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    elif files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, root, name))


class Catalogue:
    """The film tables under one root, read lazily on access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in CATALOGUE_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
