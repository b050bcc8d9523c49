"""The vote socket's raw lines as one live stream that feeds three outputs.

Every micro-batch is read once.  Its lines are stamped with their arrival time,
typed and titled, and written; the vote log and the window totals behind the top
three and the trending titles are then made from what was written.  All outputs of
a batch lie in folders named for it, which a retry overwrites, so nothing is
repeated.  Totals of a window that spans batches are added up when they are read,
so the stream keeps no state, however late a line comes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import is_valid_vote, parse_vote_line
from marquee.sources import files
from marquee.sources.tsv import read_vote_log, write_vote_log
from marquee.streaming import runner, views
from marquee.streaming import votes as live

TITLED = "title_id string, title string, score double, received_at timestamp"
PANES = "pane_start timestamp, title_id string, title string, score_sum double, n long"
COUNTS = "window_start timestamp, window_end timestamp, title_id string, title string, n long"


@dataclass(frozen=True)
class FeedOutputs:
    """What a feed has written so far."""

    votes: DataFrame
    log: DataFrame
    top_titles: DataFrame
    trending: DataFrame


def titled_votes(lines: DataFrame, titles: DataFrame) -> DataFrame:
    """Votes with their title from lines that carry a readable score and a catalogued id.

    ``lines`` needs nothing but ``line``; lines without ``received_at`` are stamped
    with the time of their micro-batch.
    """
    title_id, score = parse_vote_line("line")
    arrival = F.col("received_at") if "received_at" in lines.columns else F.current_timestamp()
    votes = lines.select(title_id.alias("title_id"), score.alias("score"), arrival.alias("received_at")).where(is_valid_vote())
    names = titles.select("title_id", F.col("primary_title").alias("title"))
    return votes.join(names, "title_id").select("title_id", "title", "score", "received_at")


def write_feed_batch(votes: DataFrame, batch_id: int, folder: str, mean_slide: int = 60, count_window: int = 360) -> None:
    """Write one batch of titled votes and its share of the three outputs."""
    spark, batch = votes.sparkSession, f"{runner.BATCH_COL}={batch_id}"
    votes.write.mode("overwrite").parquet(f"{folder}/votes/{batch}")
    votes = spark.read.schema(TITLED).parquet(f"{folder}/votes/{batch}")
    write_vote_log(live.log_rows(votes), f"{folder}/log/{batch}", mode="overwrite")
    pane = F.window("received_at", live.seconds(mean_slide)).alias("window")
    panes = votes.groupBy(pane, "title_id", "title").agg(F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n"))
    panes = panes.select(F.col("window.start").alias("pane_start"), "title_id", "title", "score_sum", "n")
    panes.write.mode("overwrite").parquet(f"{folder}/panes/{batch}")
    counts = live.tumbling_counts(votes, count_window, extra_keys=("title",))
    counts.write.mode("overwrite").parquet(f"{folder}/counts/{batch}")


def start_feed(
    lines: DataFrame, titles: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the feed on a stream of raw lines; the same folders resume it."""
    return (
        titled_votes(lines, titles)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda votes, batch_id: write_feed_batch(votes, batch_id, folder))
        .trigger(**(trigger or runner.AVAILABLE_NOW))
        .start()
    )


def read_feed(spark: SparkSession, folder: str, k: int = 3, mean_window: int = 300, mean_slide: int = 60) -> FeedOutputs:
    """The titled votes, the vote log, the top titles of each sliding window and the trending titles."""

    def table(name: str, schema: str) -> DataFrame:
        path = f"{folder}/{name}"
        return spark.read.schema(schema).parquet(path) if files.exists(spark, path) else spark.createDataFrame([], schema)

    panes = table("panes", PANES).groupBy("pane_start", "title_id", "title")
    panes = panes.agg(F.sum("score_sum").alias("score_sum"), F.sum("n").alias("n"))
    names = panes.select("title_id", "title").distinct()
    means = views.sliding_from_panes(panes.drop("title"), mean_window, mean_slide).join(names, "title_id")
    counts = table("counts", COUNTS).groupBy("window_start", "window_end", "title_id", "title").agg(F.sum("n").alias("n"))
    return FeedOutputs(
        table("votes", TITLED).drop(runner.BATCH_COL),
        read_vote_log(spark, f"{folder}/log"),
        views.top_per_window(means, k, keep=["title"]),
        views.trending_last_seen(counts, keep=["title"]),
    )
