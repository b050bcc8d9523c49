"""Column functions on hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.functions import columns as C


def test_vote_line_parsing(spark):
    # Made-up feed lines covering the malformed shapes seen on the socket.
    lines = [
        "tt1\t7", "tt1\t7.5", "tt1\t7.0", " tt1 \t 8 ", "tt1\t9\r", "tt1\t\t7", "tt1\t7\textra",
        "tt1\tabc", "tt1\t", "tt1", "\t7", "", "tt1\tNaN", "tt1\t7,5", "tt1\tten", "tt1\t-1", "tt1\t+3",
        "tt1\t.5", "tt1\t7.",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no BIGINT, line STRING")
    title, score = C.parse_vote_line("line")
    got = [(r.t, r.s) for r in df.select(title.alias("t"), score.alias("s")).orderBy("line_no").collect()]
    assert got == [
        ("tt1", 7.0), ("tt1", 7.5), ("tt1", 7.0), (" tt1 ", 8.0), ("tt1", 9.0), ("tt1", None), ("tt1", 7.0),
        ("tt1", None), ("tt1", None), ("tt1", None), (None, 7.0), (None, None), ("tt1", None), ("tt1", None),
        ("tt1", None), ("tt1", -1.0), ("tt1", 3.0), ("tt1", None), ("tt1", None),
    ]
    runs_title, runs_score = C.parse_vote_line("line", tab_runs=True)
    row = df.where(F.col("line_no") == 5).select(runs_title.alias("t"), runs_score.alias("s")).first()
    assert (row.t, row.s) == ("tt1", 7.0)


def test_window_label_boundaries_and_minute(spark):
    stamps = [dt.datetime(2024, 3, 1, 12, 4, 59, 900000), dt.datetime(2024, 3, 1, 12, 5, 0),
              dt.datetime(2024, 3, 1, 23, 58, 0), dt.datetime(2024, 2, 29, 0, 0, 1)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts TIMESTAMP")
    got = [(r.label, r.minute) for r in df.select(
        C.window_label("ts", 300).alias("label"), C.minute_of_hour("ts").alias("minute")).collect()]
    assert got == [("2024-03-01T12_05", 4), ("2024-03-01T12_10", 5), ("2024-03-02T00_00", 58),
                   ("2024-02-29T00_05", 0)]


def test_labels_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 12, 4, 59),)], "ts TIMESTAMP")
    utc = df.select(C.window_label("ts", 300).alias("l"), C.minute_of_hour("ts").alias("m")).first()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = df.select(C.window_label("ts", 300).alias("l"), C.minute_of_hour("ts").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == shifted


def test_score_text_and_keys(spark):
    df = spark.createDataFrame([("tt1", 8.0), ("tt&2", 7.5), ("tt3", -1.0), ("tt4", 100.0)], "t STRING, s DOUBLE")
    rows = df.select(C.composite_key("t", "s").alias("k")).collect()
    assert [r.k for r in rows] == ["tt1&8", "tt&2&7.5", "tt3&-1", "tt4&100"]
    back = df.select(C.composite_key("t", "s").alias("k")).select(C.key_title("k").alias("t"), C.key_score("k").alias("s"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_genre_lists_and_packing(spark):
    df = spark.createDataFrame([("Drama,,Comedy,Drama",), (None,), ("",)], "g STRING")
    assert [r.x for r in df.select(C.genre_list("g").alias("x")).collect()] == [["Drama", "Comedy"], None, []]
    packed = spark.createDataFrame([(["a", "", "b"],)], "x ARRAY<STRING>").select(C.pack_list("x").alias("p"))
    assert packed.first().p == "a%b"
    assert packed.select(C.unpack_list("p").alias("u")).first().u == ["a", "b"]


def test_half_up_in_integers(spark):
    df = spark.createDataFrame([(925, 100), (-925, 100), (924, 100), (37, 4), (15, 2)], "n BIGINT, d BIGINT")
    got = [r.x for r in df.select(C.round_half_up_ratio(F.col("n"), F.col("d")).alias("x")).collect()]
    assert got == [9, -9, 9, 9, 8]


def test_life_status_and_rating_text(spark):
    df = spark.createDataFrame([(2005, "Alpha", Decimal("10.0")), (None, "", Decimal("0.0"))],
                               "d INT, t STRING, r DECIMAL(3,1)")
    rows = df.select(C.life_status("d").alias("s"), C.title_rating_text("t", "r").alias("v")).collect()
    assert [(r.s, r.v) for r in rows] == [("2005", "Alpha%10.0"), ("Still alive!", "%0.0")]
