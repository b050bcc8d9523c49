"""Every vote stream job, replayed over a whole table, equals its SQL."""

from __future__ import annotations

import os

import pytest

from marquee.jobs import streams
from tests.conftest import assert_same_rows

CASES = {
    "feed_votes": (streams.feed_votes, streams.FEED_VOTES_SQL),
    "feed_archive": (streams.feed_archive, streams.FEED_ARCHIVE_SQL),
    "enriched_votes": (streams.enriched_votes, streams.ENRICHED_VOTES_SQL),
    "vote_log_stream": (streams.vote_log_stream, streams.VOTE_LOG_STREAM_SQL),
    "sliding_means": (streams.sliding_means, streams.SLIDING_MEANS_SQL),
    "top_ids_per_window": (streams.top_ids_per_window, streams.TOP_IDS_PER_WINDOW_SQL),
    "top_titles_per_window": (streams.top_titles_per_window, streams.TOP_TITLES_PER_WINDOW_SQL),
    "tumbling_counts": (streams.tumbling_counts, streams.TUMBLING_COUNTS_SQL),
    "trending_last_seen": (streams.trending_last_seen, streams.TRENDING_LAST_SEEN_SQL),
    "trending_adjacent": (streams.trending_adjacent, streams.TRENDING_ADJACENT_SQL),
    "live_score_counters": (streams.live_score_counters, streams.LIVE_SCORE_COUNTERS_SQL),
    "live_trending": (streams.live_trending, streams.LIVE_TRENDING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_job_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), root, sql)
