"""Language identification by nearest centroid.

A text becomes a vector of its one- to three-letter sequences, hashed into a
fixed number of dimensions, weighted by TF-IDF and scaled to length 1.  Every
language is represented by several centroids, found by clustering labelled
texts, since a language's pages fall into kinds (prose, tables, shouting).
A text gets the language of the centroid with the highest cosine, and is
rejected when even that one is further away than the language's texts lie.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import columns
from marquee.llm.columns import maybe_broadcast

DIMENSION_BITS = 13
DIMENSIONS = 1 << DIMENSION_BITS
MAX_GRAM = 3
UNKNOWN = "und"
RESULT = "language string, similarity double, rejected boolean"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ROWS = 128


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letter_grams(text: str | None) -> np.ndarray:
    """Dimensions of all one- to three-letter sequences of a text, repeats included.

    Case is ignored, and everything between two words counts as one space.
    The result is empty for a text without a letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letter_table()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    after_letter = np.concatenate(([False], letter[:-1]))
    spaced = np.where(letter, codes, 32)[letter | after_letter].astype(np.uint64)
    spaced = np.concatenate(([np.uint64(32)], spaced, np.full(int(letter[-1]), 32, np.uint64)))
    grams, key = [], np.zeros(len(spaced), np.uint64)
    for width in range(MAX_GRAM):
        key = key[: len(spaced) - width] * np.uint64(0x110001) + spaced[width:] + np.uint64(1)
        grams.append((key * _MIX) >> np.uint64(64 - DIMENSION_BITS))
    return np.concatenate(grams).astype(np.int64)


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """One row of gram counts per text."""
    counts = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in enumerate(texts):
        counts[row] = np.bincount(letter_grams(text), minlength=DIMENSIONS)
    return counts


def _scaled(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, and the least cosine at which each accepts a text."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accepts: np.ndarray

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        return _scaled(np.log1p(gram_counts(texts)) * self.idf)

    def identify(self, texts: list[str | None]) -> list[dict]:
        """Language, similarity and rejection of each text.

        A text that is null or has no letter is ``und``, with similarity 0, and rejected.
        """
        vectors = self.vectors(texts)
        if not self.languages:
            return [{"language": UNKNOWN, "similarity": 0.0, "rejected": True} for _ in texts]
        cosines = vectors @ self.centroids.T
        best = cosines.argmax(axis=1)
        found = []
        for row, k in enumerate(best):
            if not vectors[row].any():
                found.append({"language": UNKNOWN, "similarity": 0.0, "rejected": True})
                continue
            near = float(min(max(cosines[row, k], 0.0), 1.0))
            found.append(
                {"language": self.languages[k], "similarity": near, "rejected": bool(near < self.accepts[k])}
            )
        return found


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors by cosine k-means, started from far-apart texts."""
    centroids = _scaled(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        nearest = (vectors @ centroids.T).max(axis=1)
        centroids = np.vstack([centroids, vectors[nearest.argmin()]])
    for _ in range(rounds):
        member = (vectors @ centroids.T).argmax(axis=1)
        used = [c for c in range(len(centroids)) if (member == c).any()]
        centroids = _scaled(np.vstack([vectors[member == c].mean(axis=0) for c in used]))
    return centroids


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each dimension occurs, and the number of texts."""

    def count(batches):
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[np.unique(letter_grams(text.as_py()))] += 1
                n += 1
        dims = np.append(np.flatnonzero(seen), DIMENSIONS)
        yield pa.RecordBatch.from_arrays([pa.array(dims), pa.array(np.append(seen[dims[:-1]], n))], ["dim", "n"])

    sums = texts.mapInArrow(count, "dim long, n long").groupBy("dim").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(DIMENSIONS + 1, np.int64)
    for row in sums:
        found[row["dim"]] = row["n"]
    return found[:-1], int(found[-1])


def fit(
    labelled: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    per_language: int = 600,
    centroids: int = 4,
    slack: float = 0.5,
) -> LanguageModel:
    """Learn the centroids from labelled texts.

    Document frequencies cover all labelled texts.  The clustering uses a
    seeded sample of about ``per_language`` texts of each language, which is
    all that reaches the driver.  A language accepts texts down to ``slack``
    times the cosine of its least similar training text.  Rows without a text
    or language are ignored; with no rows left the model knows no language and
    calls every text ``und``.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    frequencies, n = _document_frequencies(known.select("text"))
    idf = np.log((1 + n) / (1 + frequencies)).astype(np.float32) + np.float32(0.05)
    rates = known.groupBy("language").agg(F.least(F.lit(1.0), F.lit(per_language) / F.count(F.lit(1))).alias("rate"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    rates = maybe_broadcast(rates, rates.count())
    rows = known.join(rates, "language").where(place < F.col("rate")).select("language", "text").collect()
    model = LanguageModel(idf, np.empty((0, DIMENSIONS), np.float32), [], np.empty(0))
    found, languages, accepts = [], [], []
    for name in sorted({row["language"] for row in rows}):
        vectors = model.vectors(sorted(row["text"] for row in rows if row["language"] == name))
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            continue
        own = cluster(vectors, centroids)
        furthest = float((vectors @ own.T).max(axis=1).min())
        found.extend(own)
        languages.extend([name] * len(own))
        accepts.extend([slack * furthest] * len(own))
    if not found:
        return model
    return LanguageModel(idf, np.vstack(found).astype(np.float32), languages, np.array(accepts))


def identified(text: Column, model: LanguageModel) -> Column:
    """``language``, ``similarity`` (0 to 1) and ``rejected`` of a text, as a struct."""

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(at, _ROWS).to_pylist() for at in range(0, len(texts), _ROWS))
        found = [row for part in parts for row in model.identify(part)]
        kind = pa.struct([("language", pa.string()), ("similarity", pa.float64()), ("rejected", pa.bool_())])
        return pa.array(found, kind)

    # Spark moves a filter on the result of a deterministic function below it, and then runs it twice.
    return identify.asNondeterministic()(text)


def training_rows(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """The documents outside the evaluation fold."""
    return docs.where(~columns.held_out(F.col("doc_id"), folds, fold))
