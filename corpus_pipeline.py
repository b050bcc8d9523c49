"""Corpus preparation from raw documents to a training mix.

Every stage reads what its predecessor kept.  ``run`` writes each stage's
result to the shared folder before the next one starts, so a lost executor
costs at most the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import columns, decontamination, jaccard_join, language, mixing
from marquee.llm import personal_data as personal
from marquee.llm.queries import MIX_MAX_EPOCHS, MIX_WEIGHTS
from marquee.session import small_text_batches, work_dir
from marquee.sources import files
from marquee.sources.catalog import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in none of the corpus' languages; name the language where it is missing."""
    model = language.fit(docs)
    found = docs.withColumn("_found", language.identified(F.col("text"), model))
    return (
        found.where(~F.col("_found.rejected"))
        .withColumn("lang", F.coalesce("lang", "_found.language"))
        .select(docs.columns)
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    matched = decontamination.with_matches(docs, read_table(spark, root, "benchmark"), name="_matches")
    return matched.where(F.size("_matches") == 0).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    model = personal.fit(docs)
    cleaned = docs.withColumn("text", personal.redacted(F.col("text"), model))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; ``repetition`` counts from 1."""
    size = columns.word_count(F.col("text"))
    mix = mixing.mix_sources(docs, size, cycle=MIX_WEIGHTS, max_epochs=MIX_MAX_EPOCHS)
    taken = mix.where("mix_copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "mix_copies")).alias("repetition"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix made from the documents under ``root``.

    The input of the last stage stays in the shared folder, since the result is read from it.
    """
    docs, held = read_table(spark, root, "documents"), None
    for name, stage in STAGES[:-1]:
        folder = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        with small_text_batches(spark):
            stage(spark, docs, root).write.parquet(folder)
        if held:
            files.remove_own_folder(spark, held)
        docs, held = spark.read.parquet(folder), folder
    return STAGES[-1][1](spark, docs, root)
