"""The corpus operators applied to whole tables under one root folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import columns, decontamination, jaccard_join, language, mixing, passages, quality, quality_rules, toxicity
from marquee.llm import personal_data as personal
from marquee.llm.columns import maybe_broadcast
from marquee.sources.catalog import read_table

MIX_WEIGHTS = [5.0, 2.0, 1.0]
MIX_MAX_EPOCHS = 3.0


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, repeats counted."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", columns.word_count(F.col("text")).alias("size")
    )
    mixed = mixing.mix_sources(docs, F.col("size"), cycle=MIX_WEIGHTS, max_epochs=MIX_MAX_EPOCHS)
    return mixed.select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"),
    )


def judged_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of each document and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, root, "documents"))


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = language.fit(language.training_rows(docs))
    found = docs.select("doc_id", language.identified(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        columns.held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        F.col("found.similarity").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts of the strict kinds, their digest, and all spans."""
    docs = read_table(spark, root, "documents")
    model = personal.fit(docs)
    spans = docs.select("doc_id", personal.personal_spans(F.col("text"), model).alias("spans"))
    strict = F.filter("spans", lambda span: span["strict"])
    kinds = F.transform(strict, lambda span: span["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal.STRICT_KINDS
    ]
    return spans.select(
        "doc_id",
        *counts,
        F.sha2(_written(strict), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by similar word shingles, with the smallest id of each linked group."""
    found = jaccard_join.similar_documents(read_table(spark, root, "documents"))
    return found.withColumnRenamed("component", "component_id")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or with a few edits."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.with_matches(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labelled = _labelled(spark, root, "toxic", folds=5, fold=0)
    scored = toxicity.with_toxicity(docs, toxicity.fit(labelled), name="score")
    return _predictions(scored, folds=5, fold=0, threshold=0.5)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labelled = _labelled(spark, root, "quality", folds=4, fold=2)
    scored = quality.with_quality(docs, quality.fit(labelled), name="score")
    return _predictions(scored, folds=4, fold=2, threshold=0.7)


def _labelled(spark: SparkSession, root: str, label: str, folds: int, fold: int) -> DataFrame:
    """The labelled documents outside the evaluation fold: ``doc_id``, ``text`` and the label."""
    outside = ~columns.held_out(F.col("doc_id"), folds, fold)
    docs = read_table(spark, root, "documents").select("doc_id", "text").where(outside)
    labels = read_table(spark, root, "labels").select("doc_id", label).where(outside).dropna().distinct()
    # The few bytes of each label find their documents without moving the texts, if they are few enough.
    return docs.join(maybe_broadcast(labels, labels.count()), "doc_id")


def _predictions(scored: DataFrame, folds: int, fold: int, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        columns.held_out(F.col("doc_id"), folds, fold).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that recur across documents, and which documents should drop them."""
    return passages.repeated_passages(read_table(spark, root, "documents"))
