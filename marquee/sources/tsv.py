"""Unquoted tab-separated dumps: reading, writing and publishing.

The dumps use one tab between fields, ``\\N`` for a missing value and no
quoting at all: a title may open with a double quote, and leading or
trailing spaces and empty strings are data.  Spark's CSV source drops rows of
blank fields and cannot keep an empty field apart from a missing one, so the
readers here take whole lines from the text source and split the fields with
``split``; every value stays byte for byte.  Numbers are read with ``try_cast`` so an unreadable value
becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import work_dir
from marquee.sources import files

NULL_MARKER = "\\N"
FIELD_SEP = "\t"


@F.arrow_udf(T.BooleanType())
def _opens_file(files_begun: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Whether a line is the first of its file, from the file's number where a piece begins at byte 0, else null.

    A task reads its pieces of files one after the other, so the number changes at a file's first line.
    """
    last = pa.scalar(None, pa.int64())
    for begun in files_begun:
        before = pa.concat_arrays([pa.array([last.as_py()], pa.int64()), begun])[: len(begun)]
        same = pc.fill_null(pc.equal(begun, before), False)
        yield pc.and_(pc.is_valid(begun), pc.invert(same))
        last = begun[-1] if len(begun) else last


def _without_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file; an equal line further down stays.

    The lines stay in the JVM: only a number per line passes through Python.
    """
    begun = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path"))
    # Not deterministic: it depends on the order of lines, so no filter may run before it.
    marked = lines.select("_line", _opens_file.asNondeterministic()(begun).alias("_opens"))
    return marked.where("not _opens").select("_line")


def read_lines(spark: SparkSession, path: str | Sequence[str], header: bool = True, **options) -> DataFrame:
    """Whole lines of text files, each file's first line skipped when ``header``.

    Lines are split on '\\n' only, so a carriage return stays part of its line.
    Lines without any character are skipped; a line of blanks or tabs is a row.
    """
    lines = spark.read.options(lineSep="\n", **options).text(path).withColumnRenamed("value", "_line")
    return (_without_headers(lines) if header else lines).where(F.col("_line") != "")


def field(parts: Column, i: int) -> Column:
    """The i-th field (0-based) of split line ``parts``: ``\\N`` and absent fields are null."""
    value = F.get(parts, i)
    return F.when(value != NULL_MARKER, value)


def typed_fields(lines: DataFrame, schema: T.StructType, line_col: str = "_line") -> DataFrame:
    """Split lines on single tabs and type them by ``schema``; extra fields are ignored."""
    parts = F.split(F.col(line_col), FIELD_SEP, -1)
    cols = []
    for i, f in enumerate(schema.fields):
        value = field(parts, i)
        if not isinstance(f.dataType, T.StringType):
            value = value.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*cols, *keep)


def read_tsv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, header: bool = True) -> DataFrame:
    """Typed rows of an unquoted tab-separated dump."""
    return typed_fields(read_lines(spark, path, header), schema)


def read_tsv_gzip(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Typed rows of a gzip-compressed dump, spread over many partitions.

    A gzip file cannot be split, so one task decompresses it; the
    lines are then distributed round-robin and parsed in parallel.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    return typed_fields(read_lines(spark, path, header).repartition(n), schema)


def tsv_line(df: DataFrame) -> Column:
    """One unquoted tab-separated line per row: null as ``\\N``, text unchanged."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARKER)) for c in df.columns]
    return F.concat_ws(FIELD_SEP, *values)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write headerless tab-separated part files (no quoting, no trimming).

    Arrays must be joined into strings first.  With ``partition_by`` each value
    gets its own folder and the columns are left out of the lines.
    """
    data_cols = [c for c in df.columns if c not in partition_by]
    line = tsv_line(df.select(*data_cols)).alias("value")
    out = df.select(line, *partition_by)
    writer = out.write.mode(mode).option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def publish_single_file(df: DataFrame, target: str, sort_by: Sequence[str] = ()) -> str:
    """Publish ``df`` as exactly one headerless tab-separated file at ``target``.

    The rows are computed in parallel and gathered into one writer task only
    for the final file; the part file is then moved to the named path.  An
    existing target is never replaced, and any failure raises.
    """
    spark = df.sparkSession
    if files.exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    staging = work_dir(spark, "publish")
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    write_tsv(one, staging)
    parts = files.list_files(spark, staging, "part-")
    if len(parts) != 1:
        raise OSError(f"expected one part file in {staging}, found {len(parts)}")
    files.rename(spark, f"{staging}/{parts[0]}", target)
    files.remove_own_folder(spark, staging)
    return target


# --------------------------------------------------------------------------
# The vote log: one folder per window, headerless lines title_id, score, minute

VOTE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("title_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("minute", T.IntegerType()),
    ]
)

LABEL_PREFIX = "window_label="


def write_vote_log(
    log_rows: DataFrame, root: str, mode: str = "append", partitions: int | None = None, spread: int = 4
) -> None:
    """Append (window_label, title_id, score, minute) rows as one folder per window.

    Rows are range-partitioned on (window_label, salt): each task writes a run
    of consecutive windows, so folders are written in parallel and each holds
    few files, and a window with a burst of votes is split over up to
    ``spread`` tasks.  Appending the same rows twice logs them twice; jobs
    that may be retried log through ``streaming.outputs.write_log_stream``,
    whose commit log makes a retried batch a no-op.
    """
    spark = log_rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = log_rows.select("title_id", "score", "minute", "window_label")
    salt = F.pmod(F.xxhash64("title_id", "score", "minute"), F.lit(spread))
    spread_rows = rows.repartitionByRange(n, F.col("window_label"), salt)
    write_tsv(spread_rows, root, mode, ["window_label"])


def read_vote_log(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every window folder under ``root``, with its window_label.

    A log written by a streaming job is read through the job's commit log, so
    files of a failed, retried batch are never counted.  Otherwise all folders
    are read, whatever their number; the label is the folder name.
    """
    with files.listing_tasks_per_core(spark):
        if files.exists(spark, f"{root}/_spark_metadata"):
            lines = spark.read.option("lineSep", "\n").schema("value STRING, window_label STRING").text(root)
            lines = lines.withColumnRenamed("value", "_line").where(F.col("_line") != "")
        else:
            lines = read_lines(spark, root, header=False, recursiveFileLookup="true")
            folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
            lines = lines.select("_line", F.regexp_replace(folder, "^" + LABEL_PREFIX, "").alias("window_label"))
    return typed_fields(lines, VOTE_LOG_SCHEMA)
