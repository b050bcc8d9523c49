"""Every batch job equals its reference SQL, on the regular tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from marquee.jobs import cast, titles, votes
from tests.conftest import assert_same_rows

CASES = {
    "cast_rekeyed_by_person": (titles.cast_rekeyed_by_person, titles.CAST_REKEYED_BY_PERSON_SQL),
    "titles_with_genres": (titles.titles_with_genres, titles.TITLES_WITH_GENRES_SQL),
    "title_genres": (titles.title_genres, titles.TITLE_GENRES_SQL),
    "genre_counts": (titles.genre_counts, titles.GENRE_COUNTS_SQL),
    "ratings_above_nine": (titles.ratings_above_nine, titles.RATINGS_ABOVE_NINE_SQL),
    "rated_titles": (titles.rated_titles, titles.RATED_TITLES_SQL),
    "titles_with_rating_or_zero": (titles.titles_with_rating_or_zero, titles.TITLES_WITH_RATING_OR_ZERO_SQL),
    "title_info": (titles.title_info, titles.TITLE_INFO_SQL),
    "best_rated_titles": (titles.best_rated_titles, titles.BEST_RATED_TITLES_SQL),
    "credits_without_headers": (cast.credits_without_headers, cast.CREDITS_WITHOUT_HEADERS_SQL),
    "cast_exact": (cast.cast_exact, cast.CAST_EXACT_SQL),
    "cast_contains": (cast.cast_contains, cast.CAST_CONTAINS_SQL),
    "people_with_rated_film": (cast.people_with_rated_film, cast.PEOPLE_WITH_RATED_FILM_SQL),
    "credit_info": (cast.credit_info, cast.CREDIT_INFO_SQL),
    "filmography": (cast.filmography, cast.FILMOGRAPHY_SQL),
    "costar_pairs": (cast.costar_pairs, cast.COSTAR_PAIRS_SQL),
    "credit_counts": (cast.credit_counts, cast.CREDIT_COUNTS_SQL),
    "filmography_counts": (cast.filmography_counts, cast.FILMOGRAPHY_COUNTS_SQL),
    "distinct_title_id_counts": (cast.distinct_title_id_counts, cast.DISTINCT_TITLE_ID_COUNTS_SQL),
    "distinct_title_name_counts": (cast.distinct_title_name_counts, cast.DISTINCT_TITLE_NAME_COUNTS_SQL),
    "top_titles_per_person": (cast.top_titles_per_person, cast.TOP_TITLES_PER_PERSON_SQL),
    "top_titles_with_count": (cast.top_titles_with_count, cast.TOP_TITLES_WITH_COUNT_SQL),
    "top_titles_wide": (cast.top_titles_wide, cast.TOP_TITLES_WIDE_SQL),
    "packed_top_titles": (cast.packed_top_titles, cast.PACKED_TOP_TITLES_SQL),
    "collaborators": (cast.collaborators, cast.COLLABORATORS_SQL),
    "collaborators_numbered": (cast.collaborators_numbered, cast.COLLABORATORS_NUMBERED_SQL),
    "people_by_film_count": (cast.people_by_film_count, cast.PEOPLE_BY_FILM_COUNT_SQL),
    "top_people_by_credits": (cast.top_people_by_credits, cast.TOP_PEOPLE_BY_CREDITS_SQL),
    "top_people_by_title_names": (cast.top_people_by_title_names, cast.TOP_PEOPLE_BY_TITLE_NAMES_SQL),
    "top_people_by_title_ids": (cast.top_people_by_title_ids, cast.TOP_PEOPLE_BY_TITLE_IDS_SQL),
    "top_people_names_after_cut": (cast.top_people_names_after_cut, cast.TOP_PEOPLE_NAMES_AFTER_CUT_SQL),
    "life_statuses": (cast.life_statuses, cast.LIFE_STATUSES_SQL),
    "vote_totals": (votes.vote_totals, votes.VOTE_TOTALS_SQL),
    "ratings_with_vote_totals": (votes.ratings_with_vote_totals, votes.RATINGS_WITH_VOTE_TOTALS_SQL),
    "refreshed_ratings": (votes.refreshed_ratings, votes.REFRESHED_RATINGS_SQL),
    "refreshed_ratings_rounded": (votes.refreshed_ratings_rounded, votes.REFRESHED_RATINGS_ROUNDED_SQL),
    "rounded_mean_scores": (votes.rounded_mean_scores, votes.ROUNDED_MEAN_SCORES_SQL),
    "zeroed_vote_counters": (votes.zeroed_vote_counters, votes.ZEROED_VOTE_COUNTERS_SQL),
    "vote_counters_after_votes": (votes.vote_counters_after_votes, votes.VOTE_COUNTERS_AFTER_VOTES_SQL),
    "vote_counts_wide": (votes.vote_counts_wide, votes.VOTE_COUNTS_WIDE_SQL),
    "vote_weighted_scores": (votes.vote_weighted_scores, votes.VOTE_WEIGHTED_SCORES_SQL),
    "keyed_vote_counters": (votes.keyed_vote_counters, votes.KEYED_VOTE_COUNTERS_SQL),
    "vote_minutes": (votes.vote_minutes, votes.VOTE_MINUTES_SQL),
    "vote_window_labels": (votes.vote_window_labels, votes.VOTE_WINDOW_LABELS_SQL),
    "parsed_feed_lines": (votes.parsed_feed_lines, votes.PARSED_FEED_LINES_SQL),
    "genre_ratings": (titles.genre_ratings, titles.GENRE_RATINGS_SQL),
    "rating_changes": (votes.rating_changes, votes.RATING_CHANGES_SQL),
    "distinct_votes": (votes.distinct_votes, votes.DISTINCT_VOTES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql)
