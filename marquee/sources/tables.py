"""Stored keyed tables: bulk loads from dumps, scans, key lookups and upserts.

A stored table is Parquet written range-partitioned and sorted on its key, so
every file and row group covers a narrow key range.  Lookups then read only
the row groups whose min/max statistics can hold a requested key, and scans
of one column group read only those columns.  Tables are immutable: an upsert
writes a new snapshot next to the old one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import comma_list
from marquee.sources.tsv import read_tsv

# Column layout of the title dump (first header field: tconst).
TITLE_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("title_id", T.StringType()),
        T.StructField("title_type", T.StringType()),
        T.StructField("primary_title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("is_adult", T.IntegerType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("runtime_minutes", T.IntegerType()),
        T.StructField("genres", T.StringType()),
    ]
)

# Column layout of the people dump (first header field: nconst).
PEOPLE_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("death_year", T.IntegerType()),
    ]
)

# Column layout of the principal-credits dump (first header field: tconst).
CREDIT_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("title_id", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# Column layout of the ratings dump (first header field: tconst).
RATING_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("title_id", T.StringType()),
        T.StructField("rating", T.DecimalType(3, 1)),
        T.StructField("num_votes", T.LongType()),
    ]
)

# Up to so many keys, each is tested on its own against the statistics of row groups.
FEW_KEYS = 10

VOTE_COUNTER_COLUMNS = [f"vote_{s}" for s in range(1, 11)]


def adult_flag(is_adult: str = "is_adult"):
    """0/1 flag as a boolean; anything else is null."""
    c = F.col(is_adult)
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))


def write_keyed(df: DataFrame, path: str, key: str, partitions: int | None = None) -> DataFrame:
    """Store ``df`` range-partitioned and sorted on ``key``; return the stored table.

    Without an explicit ``partitions`` adaptive execution sizes the ranges
    from the data, so small tables do not end up as many tiny files.  Bloom
    filters of the key let lookups of single keys skip most row groups.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    writer = ranged.sortWithinPartitions(key).write.mode("errorifexists")
    writer.option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path)
    return spark.read.parquet(path)


def load_titles(spark: SparkSession, dump: str, path: str) -> DataFrame:
    """Load the title dump into a stored table with one typed row per title id."""
    raw = read_tsv(spark, dump, TITLE_DUMP_SCHEMA)
    typed = raw.select(
        "title_id", "title_type", "primary_title", "original_title",
        adult_flag().alias("is_adult"),
        "start_year", "end_year", "runtime_minutes",
        comma_list("genres").alias("genres"),
    )
    return write_keyed(typed, path, "title_id")


def load_people(spark: SparkSession, dump: str, path: str) -> DataFrame:
    """Load the people dump (everyone, credited or not) into a stored table."""
    return write_keyed(read_tsv(spark, dump, PEOPLE_DUMP_SCHEMA), path, "person_id")


def load_titles_with_counters(spark: SparkSession, dump: str, path: str) -> DataFrame:
    """Load titles with ten zeroed vote counters vote_1..vote_10."""
    raw = read_tsv(spark, dump, TITLE_DUMP_SCHEMA)
    typed = raw.select(
        "title_id", "title_type", "primary_title", "original_title",
        adult_flag().alias("is_adult"),
        "start_year", "end_year", "runtime_minutes", "genres",
        *[F.lit(0).alias(c) for c in VOTE_COUNTER_COLUMNS],
    )
    return write_keyed(typed, path, "title_id")


def scan_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """One column group of a stored table; only those columns are read."""
    return spark.read.parquet(path).select(*columns)


def lookup(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Stored rows whose ``key`` is in ``keys`` (any size; repeats and unknown keys allowed).

    A few keys become a filter of the scan, which reads only row groups whose
    range and Bloom filter admit one of them.  More keys go through a left semi
    join, which returns each stored row at most once, within the keys' range.
    """
    wanted = keys.select(key).dropna()
    few = [row[0] for row in wanted.distinct().limit(FEW_KEYS + 1).collect()]
    if len(few) <= FEW_KEYS:
        return table.where(F.col(key).isin(few))
    low, high = wanted.agg(F.min(key), F.max(key)).first()
    return table.where(F.col(key).between(low, high)).join(wanted, key, "left_semi")


def upsert_columns(table: DataFrame, updates: DataFrame, key: str, path: str) -> DataFrame:
    """Merge ``updates`` into ``table`` by ``key`` and store the result as a new snapshot.

    Existing keys get the updated columns and keep their others; new keys are
    inserted with nulls elsewhere.  A null update value keeps the stored value.
    ``path`` must be a new location: the input is never overwritten in place.
    """
    spark = table.sparkSession
    target = path.rstrip("/") + "/"
    if any(f.split("://", 1)[-1].startswith(target.split("://", 1)[-1]) for f in table.inputFiles()):
        raise ValueError(f"{path} holds the table being updated; write the snapshot elsewhere")
    update_cols = [c for c in updates.columns if c != key]
    old = table.select(key, *[F.col(c).alias(f"_old_{c}") for c in table.columns if c != key])
    new = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in update_cols])
    merged = old.join(new, key, "full")
    out_cols = [F.col(key)]
    for c in table.columns:
        if c == key:
            continue
        if c in update_cols:
            out_cols.append(F.coalesce(f"_new_{c}", f"_old_{c}").alias(c))
        else:
            out_cols.append(F.col(f"_old_{c}").alias(c))
    for c in update_cols:
        if c not in table.columns:
            out_cols.append(F.col(f"_new_{c}").alias(c))
    write_keyed(merged.select(*out_cols), path, key)
    return spark.read.parquet(path)
