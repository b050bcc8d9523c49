"""Title operators: genres, ratings attached to titles, best-rated titles."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import genre_list
from marquee.operators.ranking import global_rank

RATING_TYPE = "decimal(3,1)"


def zero_rating() -> Column:
    return F.lit(0).cast(RATING_TYPE)


def filter_project(
    df: DataFrame, predicate: Column, columns: Sequence[str | Column]
) -> DataFrame:
    """Keep the rows matching ``predicate``, then project (or re-key) ``columns``."""
    return df.where(predicate).select(*columns)


def filter_missing_genres(titles: DataFrame) -> DataFrame:
    """Titles that list at least one genre."""
    return titles.where(F.col("genres").isNotNull())


def explode_genres(titles: DataFrame) -> DataFrame:
    """One row per title and distinct, non-empty genre."""
    return titles.select("title_id", F.explode(genre_list("genres")).alias("genre"))


def genre_counts(titles: DataFrame) -> DataFrame:
    """Titles per genre; a title counts once under each of its genres.

    The explode feeds a partial aggregation, so only one row per genre and
    task crosses the shuffle.
    """
    return explode_genres(titles).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def genre_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rated titles, their votes, and the vote-weighted mean rating.

    The mean is computed in tenths (sum of rating * 10 * votes over the votes),
    so it is exact before the final division.  Titles are joined before their
    genres are unpacked, which keeps the join to one row per title.
    """
    joined = titles.select("title_id", "genres").join(ratings.select("title_id", "rating", "num_votes"), "title_id")
    rated = joined.select("rating", "num_votes", F.explode(genre_list("genres")).alias("genre"))
    totals = rated.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("num_votes").alias("votes"),
        F.sum((F.col("rating") * 10).cast("bigint") * F.col("num_votes")).alias("_tenths"),
    )
    return totals.select(
        "genre", "titles", "votes", (F.col("_tenths") / F.col("votes") / 10).alias("mean_rating")
    )


def filter_rating_above(ratings: DataFrame, threshold: float = 9.0) -> DataFrame:
    """Ratings strictly above ``threshold``, taken exactly as it is written."""
    return ratings.where(F.col("rating") > F.lit(Decimal(str(threshold))))


def title_rating(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated titles: inner join on the exact title id."""
    return titles.select("title_id", F.col("primary_title").alias("title")).join(
        ratings.select("title_id", "rating"), "title_id"
    )


def title_rating_left(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every title with its rating, 0.0 when unrated."""
    joined = titles.select("title_id", F.col("primary_title").alias("title")).join(
        ratings.select("title_id", "rating"), "title_id", "left"
    )
    return joined.select("title_id", "title", F.coalesce("rating", zero_rating()).alias("rating"))


def title_info(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every id in titles or ratings: title ('' without a title row), rating (0.0 unrated)."""
    joined = titles.select("title_id", "primary_title").join(
        ratings.select("title_id", "rating"), "title_id", "full"
    )
    return joined.select(
        "title_id",
        F.coalesce("primary_title", F.lit("")).alias("title"),
        F.coalesce("rating", zero_rating()).alias("rating"),
    )


def best_rated_titles(titles: DataFrame, ratings: DataFrame, threshold: float = 9.0) -> DataFrame:
    """Titles rated strictly above ``threshold``, ranked best first, ties by id."""
    rated = title_rating(titles, filter_rating_above(ratings, threshold))
    ranked = global_rank(rated, [F.col("rating").desc(), F.col("title_id").asc()])
    return ranked.select("rank", "title_id", "title", "rating")
