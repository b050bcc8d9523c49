"""Live vote monitor: the vote log, the sliding top three titles and trending
titles, all fed by one live vote stream.

Each output is its own streaming query with its own checkpoint, so each can
be stopped, restarted or replayed independently; all three read the same
replayable source.  The log is append-only; the top three and the trend are
read from their materialized window aggregates, which are kept per title id
and joined to the catalogue when read, so only the log joins inside each
micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.tsv import read_vote_log
from marquee.streaming import runner, views
from marquee.streaming import votes as live
from marquee.streaming.outputs import RunFolders, start_log_stream


@dataclass
class MonitorFolders:
    log: RunFolders
    panes: RunFolders
    counts: RunFolders

    @classmethod
    def under(cls, base: str) -> MonitorFolders:
        return cls(*[RunFolders(f"{base}/{n}/out", f"{base}/{n}/checkpoint") for n in ("log", "panes", "counts")])


def start_vote_monitor(
    votes: DataFrame,
    titles: DataFrame,
    folders: MonitorFolders,
    trigger: dict | None = None,
    lateness: str | None = None,
    log_window: int = 300,
    mean_window: int = 300,
    mean_slide: int = 60,
    count_window: int = 360,
    log_writers: int = 1,
    log_votes: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Start the three monitor queries on one vote stream.

    ``log_writers`` tasks share the votes of each log window.  The default suits
    replays of long histories; a live job, whose batches cover one or two
    windows, sets it to its number of cores.  ``log_votes`` is the same stream
    in larger micro-batches, for replays: each one writes a file per window.
    """
    valid = live.valid_votes(votes)
    panes = live.pane_totals(valid, mean_slide, lateness)
    counts = live.tumbling_counts(valid, count_window, lateness)
    return [
        start_log_stream(live.known_votes(votes if log_votes is None else log_votes, titles), folders.log, log_window, trigger, log_writers),
        runner.upsert_batches(panes, folders.panes.out, folders.panes.checkpoint, trigger),
        runner.upsert_batches(counts, folders.counts.out, folders.counts.checkpoint, trigger),
    ]


def read_vote_monitor(
    spark: SparkSession,
    votes: DataFrame,
    titles: DataFrame,
    folders: MonitorFolders,
    k: int = 3,
    mean_window: int = 300,
    mean_slide: int = 60,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(vote log, top titles per window, trending titles) as written so far."""
    panes = runner.latest_rows(spark, folders.panes.out, ["pane_start", "title_id"], live.pane_totals(votes))
    means = views.sliding_from_panes(panes, mean_window, mean_slide)
    counts = runner.latest_rows(spark, folders.counts.out, ["window_start", "title_id"], live.tumbling_counts(votes))
    log = read_vote_log(spark, folders.log.out)
    top = views.top_per_window(views.known_titles(means, titles), k, keep=["title"])
    trending = views.trending_last_seen(views.known_titles(counts, titles), keep=["title"])
    return log, top, trending
