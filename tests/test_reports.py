"""Profiles, pages, the actor report and the end-to-end vote jobs equal their SQL,
on the regular tables and on the copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from marquee.jobs import reports
from tests.conftest import assert_same_rows

CASES = {
    "person_profiles": (reports.person_profiles, reports.PERSON_PROFILES_SQL),
    "person_pages": (reports.person_pages, reports.PERSON_PAGES_SQL),
    "actor_report": (reports.actor_report, reports.ACTOR_REPORT_SQL),
    "votes_to_ratings": (reports.votes_to_ratings, reports.VOTES_TO_RATINGS_SQL),
    "stream_vote_monitor": (reports.stream_vote_monitor, reports.STREAM_VOTE_MONITOR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), root, sql)
