"""Storage jobs over a catalogue root: text round trips, keyed lookups,
upserts and single-file publishing.  Each writes only into a fresh folder
under the shared working folder and returns what it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.titles import CAST_FILTER_SQL
from marquee.operators.cast import cast_credits, credit_counts
from marquee.operators.ratings import refresh_ratings
from marquee.plans.refresh import read_published_ratings
from marquee.session import work_dir
from marquee.sources import tables
from marquee.sources.catalog import Catalogue
from marquee.sources.tsv import publish_single_file, read_tsv, write_tsv


def titles_text_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write titles as headerless tab-separated part files and read them back."""
    out = f"{work_dir(spark, 'titles_text')}/titles"
    write_tsv(Catalogue(spark, root).titles, out)
    return read_tsv(spark, out, tables.TITLE_DUMP_SCHEMA, header=False)


TITLES_TEXT_ROUND_TRIP_SQL = "SELECT * FROM titles"


def _stored_people(spark: SparkSession, root: str) -> DataFrame:
    path = f"{work_dir(spark, 'people_table')}/people"
    return tables.write_keyed(Catalogue(spark, root).people, path, "person_id")


def credited_people_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored people rows for every person id named in the credits."""
    c = Catalogue(spark, root)
    return tables.lookup(_stored_people(spark, root), c.credits, "person_id")


CREDITED_PEOPLE_LOOKUP_SQL = """
SELECT * FROM people WHERE person_id IN (SELECT person_id FROM credits)
"""


def people_with_credit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each person's cast credit count into the stored people table."""
    c = Catalogue(spark, root)
    counts = credit_counts(cast_credits(c.credits)).withColumnRenamed("n", "credit_count")
    path = f"{work_dir(spark, 'people_upsert')}/people"
    return tables.upsert_columns(_stored_people(spark, root), counts, "person_id", path)


PEOPLE_WITH_CREDIT_COUNTS_SQL = f"""
SELECT coalesce(p.person_id, n.person_id) AS person_id, p.name, p.birth_year, p.death_year,
       n.credit_count
FROM people p FULL OUTER JOIN (
  SELECT person_id, count(*)::BIGINT AS credit_count FROM credits WHERE {CAST_FILTER_SQL} GROUP BY person_id
) n ON p.person_id = n.person_id
"""


def published_refreshed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Refresh ratings from the whole vote log and publish them as one file; read it back."""
    c = Catalogue(spark, root)
    target = f"{work_dir(spark, 'published_ratings')}/ratings.tsv"
    publish_single_file(refresh_ratings(c.ratings, c.vote_log, rounded=True), target, ["title_id"])
    return read_published_ratings(spark, target)

