"""Plain feed lines through one stream, and counters merged into a stored table."""

from __future__ import annotations

from pathlib import Path

from marquee.plans import feed
from marquee.streaming import counters, runner

LINES = ["tt1\t8", "tt1\t8", "tt2\t 7.5\r", "tt1\t\t9", "tt9\t5", " tt1\t5", "tt2\tNaN", "tt2\t+3\textra", "", "junk", "tt2\t7,5"]


def test_plain_lines_feed_all_outputs_once(spark, tmp_path: Path):
    """The lines are made up: repeated, malformed and unknown ones among them."""
    titles = spark.createDataFrame([("tt1", "One"), ("tt2", "Two")], "title_id string, primary_title string")
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    (landing / "a.txt").write_bytes("\n".join(LINES).encode())
    for text in (None, "tt1\t2"):
        if text:
            (landing / "b.txt").write_text(text)
        lines = spark.readStream.option("lineSep", "\n").text(str(landing)).withColumnRenamed("value", "line")
        runner.wait(feed.start_feed(lines, titles, out, str(tmp_path / "checkpoint")))
    expected = [("tt1", "One", 2.0), ("tt1", "One", 8.0), ("tt1", "One", 8.0), ("tt2", "Two", 3.0), ("tt2", "Two", 7.5)]

    def check() -> None:
        found = feed.read_feed(spark, out)
        assert sorted(tuple(r) for r in found.votes.select("title_id", "title", "score").collect()) == expected
        assert sorted(tuple(r) for r in found.log.select("title_id", "score").collect()) == [(i, s) for i, _, s in expected]
        assert {r["title"] for r in found.top_titles.collect()} == {"One", "Two"}
        assert {r["title"] for r in found.trending.collect()} == {"One", "Two"}

    check()
    # A batch that is retried after its outputs were written replaces them.
    rows = spark.read.schema(feed.TITLED).parquet(f"{out}/votes/batch=1").collect()
    feed.write_feed_batch(spark.createDataFrame(rows, feed.TITLED), 1, out)
    check()


def test_counters_are_stored_once_per_key(spark, tmp_path: Path):
    root = str(tmp_path / "counters")
    batches = [[("a", 1.0, 2), ("b", 2.0, 1)], [("a", 1.0, 3), ("c", 1.0, 1)], [], [("b", 2.0, 4), ("a", 7.5, 1)]]
    total: dict[tuple, int] = {}
    for number, rows in enumerate(batches):
        for *key, votes in rows:
            total[tuple(key)] = total.get(tuple(key), 0) + votes
        for _ in range(2):  # Every batch is retried once.
            counters.add_counts(spark.createDataFrame(rows, counters.SCHEMA), number, root)
        found = counters.read_counters(spark, root).collect()
        assert len(found) == len(total) and {(r["title_id"], r["score"]): r["votes"] for r in found} == total


def test_counters_start_empty(spark, tmp_path: Path):
    assert counters.read_counters(spark, str(tmp_path / "none")).collect() == []
