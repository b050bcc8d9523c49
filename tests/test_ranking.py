"""The distributed ranking helpers equal plain window functions, on data
spread over many partitions and with one group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.ranking import global_rank, rank_within, top_k, top_k_per_group


def _rows(spark):
    # Made-up rows: group g0 holds about two thirds of them; scores tie often.
    df = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("g"), (F.col("id") % 50).cast("string")))
        .otherwise(F.lit("g0")).alias("g"),
        (F.col("id") % 17).alias("score"),
        F.format_string("k%05d", F.col("id")).alias("k"),
    )
    return df.repartition(23)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_global_rank_equals_row_number(spark):
    df = _rows(spark)
    order = [F.col("score").desc(), F.col("k").asc()]
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    _same(global_rank(df, order), expected)


def test_rank_within_equals_row_number_per_group(spark):
    df = _rows(spark)
    order = [F.col("score").asc(), F.col("k").asc()]
    expected = df.withColumn("i", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int"))
    _same(rank_within(df, ["g"], order), expected)


def test_top_k_helpers(spark):
    df = _rows(spark)
    order = [F.col("score").desc(), F.col("k").asc()]
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    _same(top_k(df, order, 7), ranked.where("rank <= 7"))
    per_group = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int"))
    _same(top_k_per_group(df, ["g"], order, 3), per_group.where("rank <= 3"))
