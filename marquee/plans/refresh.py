"""Ratings refresh: fold the whole vote log into the base ratings and publish
the result as one tab-separated file.

The log is always applied to the *base* ratings.  Feeding a published file
back in would count its votes a second time, so the published file is an
output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.operators.ratings import refresh_ratings
from marquee.sources.tsv import publish_single_file, read_tsv, read_vote_log

PUBLISHED_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("title_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("num_votes", T.LongType()),
    ]
)


def refresh_and_publish(spark: SparkSession, ratings: DataFrame, log_root: str, target: str) -> str:
    """Read every window folder under ``log_root``, refresh ``ratings`` (rounded
    half-up to one decimal) and publish exactly one headerless file at ``target``."""
    log = read_vote_log(spark, log_root)
    refreshed = refresh_ratings(ratings, log, rounded=True)
    return publish_single_file(refreshed, target, sort_by=["title_id"])


def read_published_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a published ratings file as (title_id, rating, num_votes)."""
    return read_tsv(spark, path, PUBLISHED_RATINGS_SCHEMA, header=False)
