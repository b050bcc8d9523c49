"""Person profiles and profile pages.

A profile holds, per person (everyone in people, plus credited ids with no
bio): name, birth and death year, cast credit count, the three best-rated
distinct titles and the numbered co-star entries.  All parts are keyed by
person_id, so the joins that assemble the profile share one partitioning.

Pages turn the profiles of requested people into (person_id, section, rank,
value) rows: name, life status, films and collaborators, ranks restarting at
1 in each section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import PACK_SEP, life_status, title_rating_text
from marquee.operators.cast import cast_credits, costar_pairs, credit_counts, credit_info, top_titles
from marquee.sources.tables import lookup, write_keyed


def person_profiles(people: DataFrame, credits: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """One profile row per person in people or in cast credits."""
    cast = cast_credits(credits)
    info = credit_info(cast, titles, ratings)
    counts = credit_counts(cast).withColumnRenamed("n", "credit_count")
    top = top_titles(info, 3, require_rated=True).groupBy("person_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "title_id", "title", "rating"))).alias("top_titles")
    )
    # Entries sorted by (costar_id, title_id) and numbered from 1 in that order.
    entries = costar_pairs(info).groupBy("person_id").agg(
        F.array_sort(F.collect_list(F.struct("costar_id", "title_id", "title"))).alias("_pairs")
    )
    numbered = entries.select(
        "person_id",
        F.transform(
            "_pairs",
            lambda e, i: F.struct(
                (i + 1).cast("int").alias("i"),
                e["costar_id"].alias("costar_id"),
                e["title_id"].alias("title_id"),
                e["title"].alias("title"),
            ),
        ).alias("collaborators"),
    )
    bios = people.select("person_id", "name", "birth_year", "death_year")
    # Cast-side parts share the person_id partitioning; the bios come last, so
    # the full outer join's output needs no further exchange.
    cast_side = counts.join(top, "person_id", "left").join(numbered, "person_id", "left")
    profiles = bios.join(cast_side, "person_id", "full")
    return profiles.select(
        "person_id", "name", "birth_year", "death_year", "credit_count", "top_titles", "collaborators"
    )


def store_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Write the profile table once, keyed by person_id, and return it."""
    return write_keyed(profiles, path, "person_id")


def person_pages(profiles: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Page rows for the requested ids that have a profile, read from the stored ``profiles``."""
    wanted = lookup(profiles, person_ids, "person_id")
    name = wanted.select(
        "person_id", F.lit("name").alias("section"), F.lit(1).alias("rank"), F.col("name").alias("value")
    )
    status = wanted.select(
        "person_id", F.lit("status").alias("section"), F.lit(1).alias("rank"),
        life_status("death_year").alias("value"),
    )
    films = wanted.select("person_id", F.explode("top_titles").alias("t")).select(
        "person_id", F.lit("film").alias("section"), F.col("t.rank").alias("rank"),
        title_rating_text("t.title", "t.rating").alias("value"),
    )
    collaborators = wanted.select("person_id", F.explode("collaborators").alias("c")).select(
        "person_id", F.lit("collaborator").alias("section"), F.col("c.i").alias("rank"),
        F.concat(F.col("c.costar_id"), F.lit(PACK_SEP), F.col("c.title")).alias("value"),
    )
    pages = name.unionByName(status).unionByName(films).unionByName(collaborators)
    return pages.select("person_id", "section", F.col("rank").cast("int").alias("rank"), "value")
