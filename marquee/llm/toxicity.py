"""Toxicity scores from boosted trees over a few dense features.

The features are how densely a text uses insults, how close they stand to a
word for "you", and how much of it is capitals, exclamation marks, symbols and
disguised words.  Insults come from a short list and from terms mined from
labelled texts: words and word beginnings far more frequent in toxic texts,
which carries the features to languages that the list does not cover.
Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common English insults.
INSULTS = frozenset(
    "idiot moron stupid dumb loser scum trash worthless pathetic disgusting clown fool "
    "imbecile filthy ugly shut hate garbage vermin coward liar".split()
)
# Words for the person addressed, in English, French, German and Spanish.
YOU = frozenset("you your yours u tu toi vous ton ta votre du dich dir ihr dein deine usted tú te su tus".split())
# Characters that stand for letters in disguised words.
_DISGUISE = str.maketrans("013457@$!*", "oleastasii")
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*.\-]+[^\W\d_][^\s]*")
_PREFIXES = (4, 5, 6)
_MAX_DISTANCE = 5


def terms(words: Counter) -> Counter:
    """The words of a text and their beginnings of four to six letters (marked with ``~``)."""
    found = Counter(words)
    for word, n in words.items():
        for size in _PREFIXES:
            if len(word) > size:
                found[word[:size] + "~"] += n
    return found


def features(text: str | None, mined: dict[str, float]) -> list[float]:
    """The dense features of a text; all zero for a null text or one without a word."""
    text = text or ""
    folded = text.lower()
    words = _WORD.findall(folded)
    if not words:
        return [0.0] * 12
    n, counts = len(words), Counter(words)
    listed = sum(counts[word] for word in INSULTS if word in counts)
    hits: dict[str, float] = {}
    for word in counts:
        weight = mined.get(word, 0.0)
        for size in _PREFIXES:
            if len(word) > size:
                weight = max(weight, mined.get(word[:size] + "~", 0.0))
        if weight or word in INSULTS:
            hits[word] = weight
    total = sum(counts[word] for word in hits)
    near = 0
    if hits:
        addressed = -_MAX_DISTANCE - 1
        last_hit = addressed
        for at, word in enumerate(words):
            if word in YOU:
                near += at - last_hit <= _MAX_DISTANCE
                addressed = at
            if word in hits:
                near += at - addressed <= _MAX_DISTANCE
                last_hit = at
    disguised = [m.translate(_DISGUISE) for m in _DISGUISED.findall(folded)]
    revealed = sum("".join(_WORD.findall(word)) in INSULTS for word in disguised)
    letters = sum(map(len, words))
    return [
        100 * listed / n,
        math.log1p(listed),
        100 * total / n,
        math.log1p(total),
        float(len(hits)),
        sum(weight * math.log1p(counts[word]) for word, weight in hits.items()),
        near / max(total, 1),
        sum(map(str.isupper, text)) / letters,
        100 * (text.count("!") + text.count("?")) / len(text),
        100 * sum(text.count(c) for c in "#*$%&|<>@") / len(text),
        100 * len(disguised) / n + 10 * revealed,
        math.log(n),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Mined terms with their weights, the trees and the calibration; without trees the list decides."""

    mined: dict[str, float] = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _feature_column(text: Column, mined: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([features(text.as_py(), mined) for text in texts], pa.list_(pa.float64()))

    return compute(text)


def mined_terms(rows: DataFrame, max_terms: int) -> dict[str, float]:
    """Terms with their log-odds of standing in a toxic rather than another text.

    ``rows`` has ``text`` and ``label``.  Terms must stand in a few toxic texts
    and be at least eight times as frequent there.
    """

    def count(batches):
        found, texts = {0: Counter(), 1: Counter()}, Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                found[label.as_py()].update(terms(Counter(set(_WORD.findall(text.as_py().lower())))).keys())
                texts[label.as_py()] += 1
        every = [*(found[0] | found[1]), ""]
        clean = [found[0][term] for term in every[:-1]] + [texts[0]]
        toxic = [found[1][term] for term in every[:-1]] + [texts[1]]
        yield pa.RecordBatch.from_arrays([pa.array(every), pa.array(clean), pa.array(toxic)], ["term", "clean", "toxic"])

    sums = (
        rows.select("text", F.col("label").cast("int"))
        .mapInArrow(count, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .checkpoint()
    )
    whole = sums.where("term = ''").first()
    if not whole or not whole["clean"] or not whole["toxic"]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (whole["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (whole["clean"] + 1))
    least = max(3, whole["toxic"] // 400)
    best = sums.where((F.col("toxic") >= least) & (F.col("term") != "")).withColumn("odds", odds).where("odds > 2.08")
    return {row["term"]: row["odds"] for row in best.orderBy(F.desc("odds"), "term").limit(max_terms).collect()}


def fit(
    labelled: DataFrame,
    *,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    max_rows: int = 8000,
    max_terms: int = 3000,
    trees: int = 15,
) -> ToxicityModel:
    """Learn from a seeded sample of about ``max_rows`` labelled texts of each class.

    Half of the sample yields the terms, a third trains the trees and the rest
    calibrates them, so that no step is judged on what an earlier one has seen.
    Rows without a text or label are ignored.  With fewer than ten texts of a
    class the model falls back to the list of insults.
    """
    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    sizes = {row["label"]: row["count"] for row in known.where("label in (0, 1)").groupBy("label").count().collect()}
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 10:
        return ToxicityModel()
    place = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 20)) / float(1 << 20)
    rate = F.when(F.col("label") == 1, max_rows / sizes[1]).otherwise(max_rows / sizes[0])
    part = F.pmod(F.xxhash64("key", F.lit(11)), F.lit(6))
    sample = known.dropna().where("label in (0, 1)").where(place < rate).withColumn("part", part)
    mined = mined_terms(sample.where("part < 3"), max_terms)
    rows = (
        sample.where("part >= 3")
        .select(array_to_vector(_feature_column(F.col("text"), mined)).alias("features"), F.col("label").cast("double"), "part")
        .checkpoint()
        .coalesce(4)
    )
    if rows.where("part < 5").select("label").distinct().count() < 2:
        return ToxicityModel(mined)
    learner = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=5, minInstancesPerNode=5)
    model = learner.fit(rows.where("part < 5"))
    raw = model.transform(rows).select("label", vector_to_array("probability")[1].alias("raw"), "part")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw.where("part = 5"))
    return ToxicityModel(mined, model, calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the probability that each text is toxic, 0 to 1; empty texts are scored like any other.

    A hundredth of the uncalibrated output is mixed in, which keeps the order of
    texts that calibration puts on one level.
    """
    # The models add columns of their own: those of the documents are put out of their way.
    kept = F.struct(*[F.col(f"`{column}`") for column in docs.columns]).alias("_kept")
    measured = docs.select(kept, _feature_column(F.col(text), model.mined).alias("measured"))
    if model.trees is None:
        score = 1 - F.exp(-(F.col("measured")[1] + F.col("measured")[3]))
        return measured.withColumn("_score", score).select("_kept.*", F.col("_score").alias(name))
    rated = model.trees.transform(measured.withColumn("features", array_to_vector("measured")))
    rated = rated.withColumn("raw", vector_to_array("probability")[1])
    rated = model.calibration.transform(rated)
    score = 0.99 * F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)) + 0.01 * F.col("raw")
    return rated.select("_kept.*", score.alias(name))
