"""Actor report: four results from one shared cast-people-titles join.

The filmography (cast credits joined to people and titles, with ratings) is
computed once and checkpointed to the shared folder; the ranking of people by
film count, its top ten, each person's top three titles and their named
co-stars are all read from that one copy.  They are assembled into one row
per ranked person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cast import costar_pairs, people_by_film_count, top_titles
from marquee.session import shared_root


def actor_report(film: DataFrame, top_people: int = 10, top_per_person: int = 3) -> DataFrame:
    """(rank, person_id, name, film_count, in_top_ten, top_titles, collaborators) per cast member."""
    shared_root(film.sparkSession)
    shared = film.checkpoint(eager=True)
    ranking = people_by_film_count(shared).withColumnRenamed("n", "film_count")
    best = top_titles(shared, top_per_person, require_rated=False).groupBy("person_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "title_id", "title", "rating"))).alias("top_titles")
    )
    names = shared.select(F.col("person_id").alias("costar_id"), F.col("name").alias("costar_name")).distinct()
    named_pairs = costar_pairs(shared).join(names, "costar_id")
    costars = named_pairs.groupBy("person_id").agg(
        F.array_sort(F.collect_list(F.struct("costar_id", "costar_name", "title_id", "title"))).alias(
            "collaborators"
        )
    )
    report = ranking.join(best, "person_id", "left").join(costars, "person_id", "left")
    return report.select(
        "rank",
        "person_id",
        "name",
        "film_count",
        (F.col("rank") <= top_people).alias("in_top_ten"),
        "top_titles",
        "collaborators",
    )
