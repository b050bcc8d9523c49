"""Jobs that keep stored tables in order, on small hand-written rows."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from marquee.operators.collector import feed_line_quality
from marquee.operators.shifts import score_shifts
from marquee.plans.compaction import compact_vote_log
from marquee.plans.credits import write_clean_credits
from marquee.plans.snapshots import sync_table
from marquee.session import temporary_conf
from marquee.sources.tsv import write_vote_log


def test_a_newer_snapshot_replaces_the_older(spark, tmp_path: Path):
    schema = "id string, name string, year int"
    old = spark.createDataFrame([("a", "A", 1), ("b", None, 2), ("c", "C", None), ("d", "D", 4)], schema)
    new = spark.createDataFrame([("a", "a", None), ("b", None, 2), ("c", "C", 3), ("e", "E", 5)], schema)
    snapshot, changes = sync_table(old, new, "id", str(tmp_path / "new"))
    assert sorted(snapshot.collect()) == sorted(new.collect())
    found = {row["id"]: (row["change"], row["changed_columns"]) for row in changes.collect()}
    assert found == {"a": ("changed", ["name", "year"]), "c": ("changed", ["year"]), "d": ("removed", None), "e": ("added", None)}


def test_windows_written_twice_count_once(spark, tmp_path: Path):
    twice, once = "2024-02-01T00_05", "2024-02-01T00_10"
    rows = [("t1", 7.0, 1, twice)] * 4 + [("t2", 6.5, 2, twice)] * 2 + [("t1", 7.0, 6, once)] * 2 + [("t2", 7.0, 6, once)]
    schema = "title_id string, score double, minute int, window_label string"
    write_vote_log(spark.createDataFrame(rows, schema), str(tmp_path / "log"))
    table, repeated = compact_vote_log(spark, str(tmp_path / "log"), str(tmp_path / "table"))
    assert sorted(tuple(row) for row in table.collect()) == sorted(rows[:2] + rows[4:5] + rows[6:])
    assert repeated.collect() == [(twice,)]


def test_credits_are_sorted_by_their_problems(spark, tmp_path: Path):
    schema = "title_id string, ordering int, person_id string, category string"
    rows = [("t1", 1, "p1", "Actor "), ("t1", 1, "p1", "actor"), ("tconst", None, "nconst", "category"), ("t9", 1, "p9", "self"), ("t1", 2, "p9", "self")]
    titles, people = spark.createDataFrame([("t1",)], "title_id string"), spark.createDataFrame([("p1",)], "person_id string")
    found = write_clean_credits(spark.createDataFrame(rows, schema), titles, people, str(tmp_path / "credits"))
    assert sorted((r["copies"], r["category"], r["problem"]) for r in found.where("problem is not null").collect()) == [
        (1, "category", "header"), (1, "self", "unknown person"), (1, "self", "unknown title")]
    assert [tuple(row) for row in spark.read.parquet(str(tmp_path / "credits/table=clean")).collect()] == [("t1", 1, "p1", "actor", 2, None)]


def test_shifts_compare_a_day_with_all_earlier_ones(spark):
    days = [dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc) for day in (1, 2, 5)]
    rows = [(1, "t", 6.0, days[0]), (2, "t", 6.0, days[1]), (2, "t", 6.0, days[1]), (3, "t", 8.0, days[1]), (4, "t", 10.0, days[2]),
            (5, "t", 11.0, days[2]), (6, "t", float("nan"), days[2]), (7, None, 5.0, days[2])]
    found = score_shifts(spark.createDataFrame(rows, "vote_id long, title_id string, score double, received_at timestamp"))
    shifts = [(r["votes"], r["mean_score"], r["earlier_votes"], r["shift"]) for r in found.orderBy("day").collect()]
    assert shifts[:2] == [(1, 6.0, 0, None), (2, 7.0, 1, None)]
    assert shifts[2][:3] == (1, 10.0, 3) and abs(shifts[2][3] - (10 - 20 / 3) / (8 / 9) ** 0.5) < 1e-9


def test_days_are_utc_in_any_session(spark):
    late = dt.datetime(2024, 3, 1, 23, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([("tt1\t5", late)], "line string, received_at timestamp")
    with temporary_conf(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        assert feed_line_quality(feed).first()["day"] == dt.date(2024, 3, 1)
