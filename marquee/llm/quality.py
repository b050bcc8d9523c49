"""Text quality by logistic regression over hashed word n-grams.

Single words and pairs of neighbours are hashed into a fixed number of
weights.  Punctuation runs are words of their own, and so are three marks: a
word in capitals, a word that equals the one before it, and one that equals
the last but one.  The weights are learned with follow-the-regularised-leader
updates, which keep a rate for every weight and leave most of them at zero, and
a text's score is one sparse dot product.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shingles import mixed, text_blocks, word_hashes

BITS = 18
_MARKS = re.compile(r"([^\w\s]+)")
_CAPITALS = re.compile(r"\b[^\W\d_a-z]{2,}\b")
_CAPITAL, _SAME, _NEARLY_SAME, _ALWAYS = range(4)
_PAIR = np.uint64(0xD1342543DE82EF95)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a text's weights and their values, a vector of length 1.

    Every text has the constant first weight, a null or empty one nothing else.
    """
    text = text or ""
    spaced = pa.array([_MARKS.sub(r" \1 ", text)])
    data, bounds = next(text_blocks(spaced))
    hashes, _ = word_hashes(data, bounds)
    capitals = sum(word.isupper() for word in _CAPITALS.findall(text))
    pairs = mixed(hashes[:-1] * _PAIR + hashes[1:])
    places, counts = np.unique(np.concatenate([hashes, pairs]) >> np.uint64(64 - BITS), return_counts=True)
    same = int((hashes[1:] == hashes[:-1]).sum()), int((hashes[2:] == hashes[:-2]).sum())
    marks = np.array([capitals, *same], float) / max(len(hashes), 1)
    values = np.log1p(counts)
    values /= np.linalg.norm(values) if len(values) else 1
    return np.append(places.astype(np.int64) + 4, np.arange(4)), np.concatenate([values, marks, [1.0]])


@dataclass
class Learner:
    """Follow the regularised leader, one example at a time."""

    rate: float = 0.3
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.sums = np.zeros((1 << BITS) + 4)
        self.squares = np.zeros((1 << BITS) + 4)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums, squares = self.sums[places], self.squares[places]
        scale = (self.smoothing + np.sqrt(squares)) / self.rate + self.l2
        return np.where(np.abs(sums) > self.l1, (np.sign(sums) * self.l1 - sums) / scale, 0.0)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        grown = np.sqrt(self.squares[places] + slope**2) - np.sqrt(self.squares[places])
        self.sums[places] += slope - grown / self.rate * weights
        self.squares[places] += slope**2


def fit(
    labelled: DataFrame,
    *,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    max_rows: int = 12_000,
    epochs: int = 4,
) -> np.ndarray:
    """Learn the weights from a seeded sample of about ``max_rows`` labelled texts.

    The updates depend on each other, so one task makes them, on hashed vectors
    of the sample only.  Rows without a text or a label of 0 or 1 are ignored;
    without any row all weights are zero and every text scores one half.
    """
    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    known = known.where("text is not null and label in (0, 1)")
    place = F.pmod(F.xxhash64("key", F.lit(23)), F.lit(1 << 20)) / float(1 << 20)
    sample = known.where(place * known.select("label").count() < max_rows)

    def vectors(batches):
        for batch in batches:
            rows = []
            for key_, text_, label_ in zip(*batch.columns, strict=True):
                places, values = ngrams(text_.as_py())
                rows.append({"key": key_.as_py(), "label": label_.as_py(), "places": places, "values": values})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("key", pa.int64()), ("label", pa.int32()), ("places", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
    )

    def learn(batches):
        rows = [
            (np.array(places.as_py()), np.array(values.as_py()), label_.as_py())
            for batch in batches
            for label_, places, values in zip(*batch.columns[1:], strict=True)
        ]
        learner, order = Learner(), np.random.default_rng(1)
        for _ in range(epochs):
            for k in order.permutation(len(rows)):
                learner.learn(*rows[k])
        weights = learner.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["place", "weight"])

    # Ids that aren't numbers are ordered by their hashes.
    key = F.coalesce(F.col("key").try_cast("long"), F.xxhash64("key")).alias("key")
    ready = sample.select(key, "text", F.col("label").cast("int")).mapInArrow(
        vectors, "key long, label int, places array<int>, values array<float>"
    )
    # In the order of their keys, so that reruns learn the same.
    learned = ready.repartition(1).sortWithinPartitions("key").mapInArrow(learn, "place long, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 4)
    weights[learned["place"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def with_quality(docs: DataFrame, weights: np.ndarray, *, text: str = "text", name: str = "quality") -> DataFrame:
    """Add the probability that each text is good, 0 to 1; empty texts are scored by the constant alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known, found = shared.value, np.zeros(len(texts))
        for k, text_ in enumerate(texts):
            places, values = ngrams(text_.as_py())
            found[k] = 1 / (1 + np.exp(-np.clip(known[places] @ values, -30, 30)))
        return pa.array(found)

    return docs.withColumn(name, score(F.col(text)))
