"""A stream replayed over many micro-batches, with rows in no time order and a
restart in the middle, ends equal to the batch computation over the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.session import work_dir
from marquee.sources import files
from marquee.sources.catalog import read_table
from marquee.streaming import runner
from marquee.streaming import votes as live
from marquee.streaming.outputs import RunFolders

KEYS = ["window_start", "title_id"]


def _land(votes, landing: str, staging: str, parts: range, total: int) -> None:
    spark = votes.sparkSession
    chunk = F.pmod(F.xxhash64("vote_id", "title_id"), F.lit(total))
    for i in parts:
        votes.where(chunk == i).coalesce(1).write.parquet(f"{staging}/{i}")
        part = files.list_files(spark, f"{staging}/{i}", "part-")[0]
        files.rename(spark, f"{staging}/{i}/{part}", f"{landing}/votes-{i:02d}.parquet")


def _replay(spark, votes, build, job: str):
    base = work_dir(spark, job)
    run = RunFolders(f"{base}/out", f"{base}/checkpoint")
    like = build(votes)
    for first, last in ((0, 3), (3, 6)):
        _land(votes, f"{base}/landing", f"{base}/staging", range(first, last), 6)
        stream = spark.readStream.schema(votes.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
        query = runner.upsert_batches(build(stream), run.out, run.checkpoint)
        runner.wait(query)
        assert len(query.recentProgress) >= last - first
    return runner.latest_rows(spark, run.out, KEYS, like)


def _same(a, b) -> None:
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sliding_means_replay_equals_batch(spark, sf001):
    votes = read_table(spark, sf001, "votes")

    def build(df):
        return live.sliding_means(live.valid_votes(df), 300, 60)

    _same(_replay(spark, votes, build, "replay_means"), build(votes))


def test_adjacent_counts_replay_equals_batch(spark, sf001):
    votes = read_table(spark, sf001, "votes")
    titles = read_table(spark, sf001, "titles")

    def build(df):
        return live.adjacent_window_counts(live.enrich(df, titles), 360, extra_keys=("title",))

    _same(_replay(spark, votes, build, "replay_adjacent"), build(votes))


def test_lateness_bounds_the_windows_held_for_a_title():
    import json

    import pandas as pd

    from marquee.streaming import trends

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()
    for windows in ([1, 1], [3], [9, 9], [8], [2], [12]):
        (rows,) = trends._advance(("t",), iter([pd.DataFrame({"window": windows})]), state, 2)
    assert rows.values.tolist() == [["t", 12, 1, 2, 1]]
    assert json.loads(state.get[0]) == [[9, 2], [12, 1]] and state.get[1] == 1


def test_tables_stored_as_folders_stream_too(spark, sf001):
    from marquee.sources.catalog import read_table_stream

    root = work_dir(spark, "folder_tables")
    votes = read_table(spark, sf001, "votes")
    votes.repartition(4).write.parquet(f"{root}/votes.parquet")
    stream = read_table_stream(spark, root, "votes", files_per_trigger=1)
    run = RunFolders(f"{root}/out", f"{root}/checkpoint")
    counts = live.tumbling_counts(live.valid_votes(stream), 360)
    query = runner.upsert_batches(counts, run.out, run.checkpoint)
    runner.wait(query)
    assert len(query.recentProgress) >= 4
    _same(runner.latest_rows(spark, run.out, KEYS, counts), live.tumbling_counts(live.valid_votes(votes), 360))


def test_replays_that_count_take_a_bounded_number_of_bytes_at_once(spark, sf001):
    from marquee.sources.catalog import read_table_stream

    root = work_dir(spark, "large_tables")
    votes = read_table(spark, sf001, "votes")
    votes.repartition(4).write.parquet(f"{root}/votes.parquet")
    stream = read_table_stream(spark, root, "votes", bytes_per_trigger=1)
    run = RunFolders(f"{root}/out", f"{root}/checkpoint")
    counts = live.tumbling_counts(live.valid_votes(stream), 360)
    query = runner.wait(runner.upsert_batches(counts, run.out, run.checkpoint))
    assert len(query.recentProgress) >= 4
    _same(runner.latest_rows(spark, run.out, KEYS, counts), live.tumbling_counts(live.valid_votes(votes), 360))
