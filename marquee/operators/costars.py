"""How far people are apart when everyone cast in the same title is linked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_root


def costar_distances(cast: DataFrame, start: str) -> DataFrame:
    """The number of links from ``start`` to everyone in ``cast``, and through whom the last link goes.

    ``cast`` has ``person_id`` and ``title_id``; repeats change nothing.
    ``distance`` is null for people whom no chain of links reaches.
    ``via_person_id`` is the lowest id among the linked people who are one link
    nearer, and ``via_title_id`` the lowest title shared with that person.

    The search goes outwards one link a round, from people to their titles and on
    to the titles' people, so pairs of people are never formed.  Titles that were
    passed drop out, and every credit is so followed once.
    """
    shared_root(cast.sparkSession)
    cast = cast.select("person_id", "title_id").dropna().distinct().checkpoint()
    people = cast.select("person_id").distinct()
    nearest = people.where(F.col("person_id") == start).select(
        "person_id", F.lit(None).cast("string").alias("via_person_id"), F.lit(None).cast("string").alias("via_title_id")
    )
    rounds, ahead = [], cast
    while not nearest.isEmpty():
        rounds.append(nearest.withColumn("distance", F.lit(len(rounds))))
        passed = ahead.join(nearest.select("person_id"), "person_id", "left_semi").groupBy("title_id")
        passed = passed.agg(F.min("person_id").alias("via")).checkpoint()
        met = ahead.join(passed, "title_id").join(nearest.select("person_id"), "person_id", "left_anti")
        # The lowest person of any passed title comes first, then the lowest of the titles that hold this person.
        best = met.groupBy("person_id").agg(F.min(F.struct("via", "title_id")).alias("best"))
        nearest = best.select(
            "person_id", F.col("best.via").alias("via_person_id"), F.col("best.title_id").alias("via_title_id")
        ).checkpoint()
        ahead = ahead.join(passed, "title_id", "left_anti").checkpoint()
    if not rounds:
        unknown = [F.lit(None).cast(kind).alias(name) for name, kind in
                   (("distance", "int"), ("via_person_id", "string"), ("via_title_id", "string"))]
        return people.select("person_id", *unknown)
    found = reduce(DataFrame.unionByName, rounds)
    return people.join(found, "person_id", "left").select("person_id", "distance", "via_person_id", "via_title_id")
