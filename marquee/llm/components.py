"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir
from marquee.sources import files


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``root``) of every linked id (``node``) but the smallest ones.

    ``links`` has two columns of ids; directions, repeats and links of an id to
    itself do not matter.  Each round ties an id's larger neighbours, then all
    its neighbours, to its smallest one, which takes a number of rounds that
    grows with the logarithm of the longest chain.  Neighbours are never
    gathered: an id's smallest neighbour is a partial aggregate, joined back.

    Rounds pass on written tables: a checkpoint would keep the estimated size of
    its plan, which is squared in every round until the driver drowns in digits.
    """
    spark, folders = links.sparkSession, []

    def written(rows: DataFrame) -> DataFrame:
        folders.append(work_dir(spark, "links"))
        rows.write.parquet(folders[-1])
        if len(folders) > 1:
            files.remove_own_folder(spark, folders.pop(0))
        return spark.read.parquet(folders[-1])

    a, b = (F.col(name) for name in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    links = written(links)
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (
            both.where(F.col("root") > F.col("node"))
            .join(low, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").where(F.col("root") != F.col("low"))
        links = small.select(F.col("root").alias("node"), F.col("low").alias("root")).union(low).distinct()
        links = written(links)
    links = links.checkpoint()
    files.remove_own_folder(spark, folders.pop())
    return links
