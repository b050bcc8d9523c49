"""Physical plan checks: no cartesian products or Python evaluation, filters
and column pruning reach the Parquet scan, and top-k operators keep only k
rows per task before shuffling."""

from __future__ import annotations

import contextlib
import io

import pytest

from marquee.jobs import cast, titles, votes
from tests.test_catalog_jobs import CASES


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


LAZY_JOBS = sorted(n for n in CASES if n not in {"best_rated_titles", "collaborators_numbered", "people_by_film_count"})


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cartesian_product_or_python(spark, sf001, name):
    plan = plan_text(CASES[name][0](spark, sf001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, f"{name}: {banned}"


def test_cast_filter_is_pushed_into_the_scan(spark, sf001):
    plan = plan_text(cast.credit_counts(spark, sf001))
    assert "PushedFilters: [In(category, [actor,actress,self])]" in plan
    assert "ReadSchema: struct<person_id:string,category:string>" in plan


def test_rating_threshold_is_pushed_into_the_scan(spark, sf001):
    plan = plan_text(titles.ratings_above_nine(spark, sf001))
    assert "GreaterThan(rating,9.0)" in plan


def test_per_person_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(cast.top_titles_per_person(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit below the exchange, a final one above


def test_global_top_k_is_take_ordered(spark, sf001):
    plan = plan_text(cast.top_people_by_credits(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_distinct_counts_aggregate_in_two_phases(spark, sf001):
    plan = plan_text(cast.distinct_title_id_counts(spark, sf001))
    assert plan.count("HashAggregate") >= 4


def test_vote_counters_use_no_join(spark, sf001):
    plan = plan_text(votes.vote_counts_wide(spark, sf001))
    assert "Join" not in plan


def test_stream_plans_semi_join_ids_and_panes_do_not_expand(spark, sf001):
    from marquee.sources.catalog import read_table, read_table_stream
    from marquee.streaming import votes as live

    stream = read_table_stream(spark, sf001, "votes")
    titles = read_table(spark, sf001, "titles")
    known = plan_text(live.known_votes(stream, titles))
    assert "LeftSemi" in known and "primary_title" not in known
    assert "Expand" in plan_text(live.sliding_means(stream, 300, 60))
    assert "Expand" not in plan_text(live.pane_totals(stream, 60))
