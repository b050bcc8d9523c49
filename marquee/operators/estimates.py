"""Ratings that unrated titles would probably get, learned from the rated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import floor_div, genre_list, is_cast_exact
from marquee.session import shared_root


def _traits(titles: DataFrame, credits: DataFrame) -> list[DataFrame]:
    """What titles may have in common, broad traits first: tables of ``title_id`` and ``trait``."""
    kind = F.coalesce("title_type", F.lit("?"))
    decade = F.coalesce(floor_div(F.col("start_year"), 10).cast("string"), F.lit("?"))
    cast = credits.where(is_cast_exact()).select("title_id", F.col("person_id").alias("trait"))
    return [
        titles.select("title_id", kind.alias("trait")),
        titles.select("title_id", F.concat_ws(" ", kind, decade).alias("trait")),
        titles.select("title_id", F.explode(genre_list("genres")).alias("trait")),
        cast.dropna().distinct(),
    ]


def trait_effects(rated: DataFrame) -> DataFrame | None:
    """How far each ``trait`` moves a rating, from rows of ``trait`` and ``residual``.

    A trait's mean residual counts in full only if many titles have the trait.
    How many it takes follows from an analysis of variance: the more the traits
    differ beyond what chance explains, the fewer.  None if chance explains all.
    """
    residual = F.col("residual")
    groups = rated.groupBy("trait").agg(
        F.count(residual).alias("n"), F.avg(residual).alias("mean"), F.sum(residual * residual).alias("squares")
    )
    groups = groups.checkpoint()
    n, mean = F.col("n"), F.col("mean")
    sums = [F.count(n), F.sum(n), F.sum(n * n), F.sum(n * mean), F.sum(n * mean * mean), F.sum("squares")]
    traits, rows, rows_squared, total, between, squares = groups.agg(*sums).first()
    if traits < 2 or rows == traits:
        return None
    centre = total / rows
    within = max(0.0, squares - between) / (rows - traits)
    spread = (between - rows * centre**2 - (traits - 1) * within) / (rows - rows_squared / rows)
    if spread <= 0:
        return None
    return groups.select("trait", ((mean - centre) * n * spread / (n * spread + within)).alias("effect"))


def estimated_ratings(titles: DataFrame, ratings: DataFrame, credits: DataFrame) -> DataFrame:
    """An ``estimate`` between 1 and 10 for every title without a rating.

    Starting from the mean rating, the effects of type, decade, genres and cast
    are added one after the other, each learned from what the earlier ones leave
    unexplained.  A title of unknown type, year, genres or cast gets what the rest
    says.  Repeated titles and ratings count once, and titles without an id are
    left out.  Without any rating the estimates are null.
    """
    shared_root(titles.sparkSession)
    columns = ["primary_title", "title_type", "start_year", "genres"]
    titles = titles.where("title_id is not null").groupBy("title_id").agg(F.min(F.struct(*columns)).alias("_title"))
    titles = titles.select("title_id", "_title.*")
    known = ratings.groupBy("title_id").agg(F.avg(F.col("rating").cast("double")).alias("rating"))
    titles = titles.join(known, "title_id", "left").checkpoint()

    start = titles.agg(F.avg("rating")).first()[0]
    estimates = titles.select("title_id", "primary_title", "rating", F.lit(start).cast("double").alias("estimate"))
    for traits in _traits(titles, credits):
        residuals = estimates.where("rating is not null").select("title_id", (F.col("rating") - F.col("estimate")).alias("residual"))
        effects = trait_effects(traits.join(residuals, "title_id"))
        if effects is None:
            continue
        moved = traits.join(effects, "trait").groupBy("title_id").agg(F.sum("effect").alias("effect"))
        better = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
        estimates = estimates.join(moved, "title_id", "left").withColumn("estimate", better).drop("effect").checkpoint()

    within_scale = F.when(F.col("estimate").isNotNull(), F.greatest(F.lit(1.0), F.least(F.lit(10.0), "estimate")))
    unrated = estimates.where("rating is null")
    return unrated.select("title_id", F.col("primary_title").alias("title"), within_scale.alias("estimate"))
