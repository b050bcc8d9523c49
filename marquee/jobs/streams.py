"""Vote stream jobs over a catalogue root.

Each job reads a table of the root as a replayable stream (the file source),
runs its streaming query until everything available is processed, and returns
the sink's content as a batch DataFrame.  Outputs and checkpoints go to a
fresh folder under the shared working folder, so a job can be stopped and
restarted from its checkpoint without losing or repeating rows.  The ``*_SQL``
constants state each final result in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.votes import PARSED_FEED_LINES_SQL, VALID_VOTES_SQL
from marquee.plans import feed
from marquee.sources.catalog import REPLAY_BYTES_PER_TRIGGER, read_table, read_table_stream
from marquee.sources.tsv import read_vote_log
from marquee.streaming import counters, outputs, runner, trends, views
from marquee.streaming import votes as live

# Window settings of the live vote jobs, in seconds.
LOG_WINDOW = outputs.LOG_WINDOW
MEAN_WINDOW, MEAN_SLIDE = 300, 60
COUNT_WINDOW = 360
TOP_K = 3


def _votes(spark: SparkSession, root: str) -> DataFrame:
    return read_table_stream(spark, root, "votes")


def _votes_to_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid votes in micro-batches of a bounded size."""
    return live.valid_votes(read_table_stream(spark, root, "votes", bytes_per_trigger=REPLAY_BYTES_PER_TRIGGER))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return live.enrich(_votes(spark, root), read_table(spark, root, "titles"))


def _known(spark: SparkSession, root: str) -> DataFrame:
    return live.known_votes(_votes(spark, root), read_table(spark, root, "titles"))


# --------------------------------------------------------------------------
# Feed ingestion


def feed_votes(spark: SparkSession, root: str) -> DataFrame:
    """Typed votes from the raw feed lines; unusable lines drop."""
    lines = read_table_stream(spark, root, "vote_feed")
    return outputs.append_rows(spark, "feed_votes", live.parse_feed(lines))


FEED_VOTES_SQL = f"""
SELECT p.line_no, timezone('UTC', f.received_at) AS received_at, p.title_id, p.score
FROM ({PARSED_FEED_LINES_SQL}) p JOIN vote_feed f ON p.line_no = f.line_no
WHERE p.title_id IS NOT NULL AND p.score IS NOT NULL
"""


def titled_feed_votes(spark: SparkSession, root: str) -> DataFrame:
    """Plain feed lines turned into titled votes by the stream that also feeds the log, the top three and trending."""
    run = outputs.RunFolders.fresh(spark, "titled_feed")
    lines = read_table_stream(spark, root, "vote_feed").select("line")
    runner.wait(feed.start_feed(lines, read_table(spark, root, "titles"), run.out, run.checkpoint))
    return feed.read_feed(spark, run.out).votes.select("title_id", "title", "score")


TITLED_FEED_VOTES_SQL = f"""
SELECT v.title_id, t.primary_title AS title, v.score FROM ({FEED_VOTES_SQL}) v JOIN titles t USING (title_id)
"""


def feed_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every feed line and read the archive back."""
    run = outputs.RunFolders.fresh(spark, "feed_archive")
    outputs.archive_folder(spark, read_table_stream(spark, root, "vote_feed"), run)
    return outputs.read_archive(spark, run.out)


FEED_ARCHIVE_SQL = "SELECT line FROM vote_feed"


# --------------------------------------------------------------------------
# Enrichment and the vote log


def enriched_votes(spark: SparkSession, root: str) -> DataFrame:
    """Known live votes with their title name."""
    return outputs.append_rows(spark, "enriched_votes", _enriched(spark, root))


ENRICHED_VOTES_SQL = f"""
SELECT v.vote_id, timezone('UTC', v.received_at) AS received_at, v.title_id, t.primary_title AS title, v.score
FROM ({VALID_VOTES_SQL}) v JOIN titles t ON v.title_id = t.title_id
"""


def vote_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Log known votes per 5-minute window and read the log back."""
    run = outputs.RunFolders.fresh(spark, "vote_log")
    outputs.write_log_stream(_known(spark, root), run)
    return read_vote_log(spark, run.out).select("window_label", "title_id", "score", "minute")


LOG_LABEL_SQL = (
    "strftime(make_timestamp((epoch_us(v.received_at) // 300000000 + 1) * 300000000), '%Y-%m-%dT%H_%M')"
)

VOTE_LOG_STREAM_SQL = f"""
SELECT {LOG_LABEL_SQL} AS window_label, v.title_id, v.score,
       CAST((epoch_us(v.received_at) // 60000000) % 60 AS INTEGER) AS minute
FROM ({VALID_VOTES_SQL}) v JOIN titles t ON v.title_id = t.title_id
"""


# --------------------------------------------------------------------------
# Windowed aggregates and what is read from them


def sliding_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per title in 300 s windows sliding by 60 s.

    The stream keeps one 60 s pane per title; windows are assembled from five
    panes when read.
    """
    panes = live.pane_totals(_votes_to_count(spark, root), MEAN_SLIDE)
    table = outputs.materialize(spark, "vote_panes", panes, ["pane_start", "title_id"])
    return views.sliding_from_panes(table, MEAN_WINDOW, MEAN_SLIDE)


def _sliding_sql(rows_sql: str, extra: str = "") -> str:
    return f"""
    SELECT make_timestamp(s) AS window_start, make_timestamp(s + 300000000) AS window_end,
           title_id{extra}, avg(score) AS mean_score, count(*)::BIGINT AS n
    FROM (SELECT title_id{extra}, score, (epoch_us(received_at) // 60000000 - k) * 60000000 AS s
          FROM ({rows_sql}), range(0, 5) AS r(k))
    GROUP BY s, title_id{extra}
    """


SLIDING_MEANS_SQL = _sliding_sql(VALID_VOTES_SQL)


def top_ids_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The three title ids with the best mean score in each sliding window."""
    return views.top_per_window(sliding_means(spark, root), TOP_K)


TOP_IDS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, title_id, mean_score FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY mean_score DESC, title_id) AS rank
  FROM ({SLIDING_MEANS_SQL})
) WHERE rank <= 3
"""


def top_titles_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Best three catalogued titles per sliding window; the catalogue is joined
    to the materialized window means, not inside each micro-batch."""
    known = views.known_titles(sliding_means(spark, root), read_table(spark, root, "titles"))
    return views.top_per_window(known, TOP_K, keep=["title"])


TOP_TITLES_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, title_id, title, mean_score FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY mean_score DESC, title_id) AS rank
  FROM ({_sliding_sql(ENRICHED_VOTES_SQL, ", title")})
) WHERE rank <= 3
"""


def tumbling_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live votes per title in each 360 s tumbling window."""
    counts = live.tumbling_counts(_votes_to_count(spark, root), COUNT_WINDOW)
    return outputs.materialize(spark, "tumbling_counts", counts, ["window_start", "title_id"])


def _tumbling_sql(rows_sql: str, extra: str = "") -> str:
    return f"""
    SELECT make_timestamp(b * 360000000) AS window_start, make_timestamp((b + 1) * 360000000) AS window_end,
           title_id{extra}, count(*)::BIGINT AS n
    FROM (SELECT *, epoch_us(received_at) // 360000000 AS b FROM ({rows_sql}))
    GROUP BY b, title_id{extra}
    """


TUMBLING_COUNTS_SQL = _tumbling_sql(VALID_VOTES_SQL)


def trending_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued titles whose window count beats their last window with votes."""
    known = views.known_titles(tumbling_counts(spark, root), read_table(spark, root, "titles"))
    return views.trending_last_seen(known, keep=["title"])


TRENDING_LAST_SEEN_SQL = f"""
SELECT window_start, window_end, title_id, title, n, prev FROM (
  SELECT *, coalesce(lag(n) OVER (PARTITION BY title_id ORDER BY window_start), 0)::BIGINT AS prev
  FROM ({_tumbling_sql(ENRICHED_VOTES_SQL, ", title")})
) WHERE n > prev
"""


def trending_adjacent(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued titles whose window count beats the directly preceding window."""
    pairs = live.adjacent_window_counts(_votes_to_count(spark, root), COUNT_WINDOW)
    table = outputs.materialize(spark, "adjacent_counts", pairs, ["window_start", "title_id"])
    known = views.known_titles(table.where(F.col("n") > F.col("prev")), read_table(spark, root, "titles"))
    return known.select("window_start", "window_end", "title_id", "title", "n", "prev")


TRENDING_ADJACENT_SQL = f"""
WITH c AS ({_tumbling_sql(ENRICHED_VOTES_SQL, ", title")})
SELECT c.window_start, c.window_end, c.title_id, c.title, c.n, coalesce(p.n, 0)::BIGINT AS prev
FROM c LEFT JOIN c p ON p.title_id = c.title_id AND p.window_end = c.window_start
WHERE c.n > coalesce(p.n, 0)
"""


def live_score_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per-(title, score) vote counters kept up to date micro-batch by micro-batch."""
    run = outputs.RunFolders.fresh(spark, "score_counters")
    runner.wait(
        live.valid_votes(_votes(spark, root))
        .writeStream.option("checkpointLocation", run.checkpoint)
        .foreachBatch(lambda votes, batch_id: counters.add_counts(live.score_counters(votes), batch_id, run.out))
        .trigger(**runner.AVAILABLE_NOW)
        .start()
    )
    return counters.read_counters(spark, run.out)


LIVE_SCORE_COUNTERS_SQL = f"""
SELECT title_id, score, count(*)::BIGINT AS votes FROM ({VALID_VOTES_SQL}) GROUP BY title_id, score
"""


# --------------------------------------------------------------------------
# A restartable counting job over a landing folder


def start_window_counts(
    spark: SparkSession,
    landing: str,
    schema,
    run: outputs.RunFolders,
    length_seconds: int = COUNT_WINDOW,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Start (or resume from ``run.checkpoint``) the tumbling vote-count job over ``landing``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    counts = live.tumbling_counts(live.valid_votes(reader.parquet(landing)), length_seconds)
    return runner.upsert_batches(counts, run.out, run.checkpoint, trigger=trigger), counts


def read_window_counts(spark: SparkSession, run: outputs.RunFolders, like: DataFrame) -> DataFrame:
    """Current window counts of a job started with ``start_window_counts``."""
    return runner.latest_rows(spark, run.out, ["window_start", "title_id"], like)



def live_trending(spark: SparkSession, root: str) -> DataFrame:
    """Last-seen trending from per-title live state instead of the full table of
    window counts; every vote counts, whatever the order of the files."""
    counts = trends.live_last_seen_counts(_known(spark, root), COUNT_WINDOW)
    table = outputs.materialize(spark, "live_trend", counts, ["window_start", "title_id"])
    known = views.known_titles(trends.live_trending(table), read_table(spark, root, "titles"))
    return known.select("window_start", "window_end", "title_id", "title", "n", "prev")


LIVE_TRENDING_SQL = TRENDING_LAST_SEEN_SQL
