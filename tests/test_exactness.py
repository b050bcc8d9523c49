"""Results that must not lose, round or delay anything, on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.jobs import collector as jobs
from marquee.operators import cast, collector, ratings, titles
from marquee.sources import tsv
from marquee.streaming import votes as live
from tests.conftest import assert_same_rows

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def test_blank_and_control_characters_survive_a_round_trip(spark, tmp_path):
    rows = [("", ""), (" ", ""), ("x", "y"), ("a\u0001b", "z")]
    df = spark.createDataFrame(rows, "a string, b string")
    tsv.write_tsv(df, f"{tmp_path}/out")
    back = tsv.read_tsv(spark, f"{tmp_path}/out", df.schema, header=False)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_only_the_first_line_of_each_file_is_a_header(spark, tmp_path):
    (tmp_path / "one.tsv").write_text("id\tname\n1\ta\nid\tname\n")
    (tmp_path / "two.tsv").write_text("id\tname\n2\t\n\t\n")
    schema = spark.createDataFrame([], "id string, name string").schema
    back = tsv.read_tsv(spark, str(tmp_path), schema)
    assert sorted(map(tuple, back.collect())) == [("", ""), ("1", "a"), ("2", ""), ("id", "name")]


@pytest.mark.parametrize("threshold, kept", [(8.95, ["9.0", "9.1"]), (9.05, ["9.1"]), (9.0, ["9.1"])])
def test_thresholds_are_taken_as_given(spark, threshold, kept):
    rows = spark.sql("SELECT * FROM VALUES ('t1', 8.9BD, 5L), ('t2', 9.0BD, 5L), ('t3', 9.1BD, 5L) AS (title_id, rating, num_votes)")
    found = titles.filter_rating_above(rows, threshold).collect()
    assert sorted(str(row["rating"]) for row in found) == kept


def test_scores_are_summed_without_rounding(spark):
    base = spark.sql("SELECT 't1' AS title_id, CAST(9.0 AS decimal(3,1)) AS rating, 1L AS num_votes")
    log = spark.createDataFrame([("t1", 7.25)] * 3, "title_id string, score double")
    assert ratings.refresh_ratings(base, log, rounded=False).first()["rating"] == pytest.approx(7.6875)
    assert ratings.refresh_ratings(base, log, rounded=True).first()["rating"] == 7.7


def test_estimated_title_counts_stay_within_five_percent(spark):
    people = spark.range(5000).select(F.col("id").cast("string").alias("person_id"), F.lit(39).alias("k"))
    busy = spark.range(50).select(F.concat(F.lit("b"), "id").alias("person_id"), F.lit(3000).alias("k"))
    credits = people.union(busy).select("person_id", "k", F.explode(F.sequence(F.lit(1), "k")).alias("i"))
    credits = credits.select("person_id", "k", F.concat("person_id", F.lit("-"), "i").alias("title_id"))
    exact = credits.select("person_id", "k").distinct()
    found = cast.approx_distinct_title_id_counts(credits).join(exact, "person_id")
    assert found.where(F.abs(F.col("n") - F.col("k")) > F.greatest(F.lit(1), 0.05 * F.col("k"))).count() == 0


def _stream_adjacent(spark, tmp_path, seconds, lateness):
    """Window counts after one micro-batch per vote, each vote given in seconds after the start."""
    schema = "vote_id long, title_id string, score double, ts timestamp, received_at timestamp"
    for k, second in enumerate(seconds):
        at = T0 + dt.timedelta(seconds=second)
        spark.createDataFrame([(k, "t1", 7.0, at, at)], schema).coalesce(1).write.parquet(f"{tmp_path}/in/{k:03d}")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    query = (
        live.adjacent_window_counts(source, 360, lateness)
        .writeStream.format("memory").queryName("adjacent").outputMode("complete")
        .option("checkpointLocation", f"{tmp_path}/check").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return {row["window_start"]: (row["n"], row["prev"]) for row in spark.table("adjacent").collect()}


def test_votes_on_time_count_in_adjacent_windows(spark, tmp_path):
    assert _stream_adjacent(spark, tmp_path, [0, 10, 30], "5 minutes") == {T0: (3, 0)}


def test_votes_slightly_late_across_a_window_edge_count(spark, tmp_path):
    found = _stream_adjacent(spark, tmp_path, [350, 361, 358], "10 minutes")
    assert found == {T0: (2, 0), T0 + dt.timedelta(seconds=360): (1, 2)}


def test_late_votes_count_each_vote_once(spark):
    def vote(vote_id, title, lag):
        return vote_id, title, 5.0, T0, T0 + dt.timedelta(seconds=lag)

    rows = [vote(1, "a", 60), vote(2, "a", 60.5), vote(3, "a", 100), vote(3, "a", 100), vote(4, None, 500)]
    votes = spark.createDataFrame(rows, "vote_id long, title_id string, score double, ts timestamp, received_at timestamp")
    assert [tuple(row) for row in collector.late_votes(votes).collect()] == [
        ("a", T0.date(), 2, 60.5, 100.0, 100.0, 100.0)
    ]


def test_feed_lines_fall_into_one_outcome(spark):
    # Lines made up for the test, most of them broken on purpose.
    lines = ["tt1\t7", "tt1\t 7.5 \r", "\t7", "tt1\t\t7", "tt1\tNaN", "tt1\t7,5", "tt1\t11", "tt1\t-1", "", "tt1 7", " \t3\tx"]
    feed = spark.createDataFrame([(k, T0, line) for k, line in enumerate(lines)], "line_no long, received_at timestamp, line string")
    assert tuple(collector.feed_line_quality(feed).first()) == (T0.date(), 11, 3, 1, 3, 2, 2)


@pytest.mark.parametrize("name", ["late_votes", "feed_line_quality"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_collector_checks_match_their_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, root), root, getattr(jobs, f"{name.upper()}_SQL"))
