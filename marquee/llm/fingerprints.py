"""Document fingerprints from MinHash, and the near copies that they find.

A text's word shingles pass through many universal hash functions, and the least
value of each is kept.  Two texts have the same least value with a probability
that is the Jaccard similarity of their shingle sets, so the share of equal
values estimates it.  A fingerprint holds the lowest byte of every value.

To find near copies without comparing all documents, the values are cut into
bands.  Documents with an equal band meet in a join.  Each is first compared with
the centre of most of its bands, which joins up a group of thousands of copies at
the cost of one comparison per document.  Bands that still hold several groups are
then compared with a few of their documents, and what is left of them in full.  Parity sketches
drop most pairs below the threshold; the exact Jaccard similarity of the shingle
sets decides about the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import maybe_broadcast
from marquee.llm.components import connected_components
from marquee.llm.shingles import mixed, set_id, shingles, text_blocks, word_hashes
from marquee.llm.verification import SKETCH_TYPE, SKETCH_WORDS, may_be_similar, parity_sketch, similar_pairs
from marquee.session import shared_root, small_text_batches

WIDTH = 5
PERCENT = 75
HASHES = 128
# 16 bands of 4 values meet for 99.8 % of the pairs at the least similarity.
BANDS, BAND_VALUES = 16, 4
LEADERS, ROUNDS = 8, 2
_BLOCK = 1024
_NUMBERS = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FACTORS, _TERMS = _NUMBERS[:HASHES, None] | np.uint64(1), _NUMBERS[HASHES:, None]
_HALF = np.uint64(32)


def signature(grams: np.ndarray, count: int = HASHES) -> np.ndarray:
    """The least value of each of the first ``count`` hash functions over the shingles of a text.

    The upper half of ``factor * x + term`` modulo 2**64 is a universal hash of a 32-bit ``x``.
    """
    grams = grams >> _HALF
    least = np.full(count, 2**64 - 1, np.uint64)
    for start in range(0, len(grams), _BLOCK):
        np.minimum(least, (_FACTORS[:count] * grams[start : start + _BLOCK] + _TERMS[:count]).min(axis=1), out=least)
    return (least >> _HALF).astype(np.uint32)


def _shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingles of each text, repeats included."""
    for data, bounds in text_blocks(texts):
        hashes, firsts = word_hashes(data, bounds)
        yield from (shingles(hashes[firsts[k] : firsts[k + 1]], width) for k in range(len(bounds) - 1))


def fingerprint(text: Column, *, width: int = WIDTH) -> Column:
    """The fingerprint of a text as hexadecimal digits; empty for a text that is null or has no word.

    The whole text counts, A-Z in lower case.  A text of fewer than ``width`` words is one shingle.
    """

    @F.arrow_udf("string")
    def written(texts: pa.Array) -> pa.Array:
        found = [signature(g).astype(np.uint8).tobytes().hex() if len(g) else "" for g in _shingles(texts, width)]
        return pa.array(found, pa.string())

    return written(text)


def likeness(one: Column, other: Column) -> Column:
    """The estimated similarity of the texts behind two fingerprints, from 0 to 1.

    Equal fingerprints give 1, empty ones included; an empty and another one
    give 0.  Null if either is null.
    """

    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([compared(*pair) for pair in zip(ones.to_pylist(), others.to_pylist(), strict=True)], pa.float64())

    return compare(one, other)


def compared(one: str | None, other: str | None) -> float | None:
    """``likeness`` of two fingerprints at hand."""
    if one is None or other is None:
        return None
    if one == other or not one or not other:
        return float(one == other)
    values = [np.frombuffer(bytes.fromhex(text), np.uint8) for text in (one, other)]
    # Different values share their lowest byte once in 256 times.
    return max(0.0, (float(np.mean(values[0] == values[1])) * 256 - 1) / 255)


def _band_rows(docs: DataFrame, width: int) -> DataFrame:
    """``key``, ``node``, the id of the document's shingle set, its ``size``, ``sketch`` and ``bands``, its band values."""

    @F.arrow_udf(f"struct<node long, size int, sketch {SKETCH_TYPE}, bands array<long>>")
    def bands(texts: pa.Array) -> pa.Array:
        nodes, sizes, sketches, values = [], [], [], []
        for grams in _shingles(texts, width):
            distinct = np.unique(grams)
            nodes.append(set_id(distinct) if len(grams) else None)
            sizes.append(len(distinct))
            sketches.append(parity_sketch(distinct))
            if len(grams):
                held = signature(distinct, BANDS * BAND_VALUES).astype(np.uint64).reshape(BANDS, BAND_VALUES)
                band = np.arange(BANDS, dtype=np.uint64)
                for column in held.T:
                    band = mixed(band) + column
                values.append(mixed(band).astype(np.int64))
        ends = np.cumsum([0, *(0 if node is None else BANDS for node in nodes)])
        flat = np.concatenate(values) if values else np.empty(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        words = np.array(sketches, np.int64).reshape(-1, SKETCH_WORDS)
        sketch = pa.StructArray.from_arrays([pa.array(w) for w in words.T], [f"w{k}" for k in range(SKETCH_WORDS)])
        columns = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), sketch, lists]
        return pa.StructArray.from_arrays(columns, ["node", "size", "sketch", "bands"])

    return docs.select("key", bands("text").alias("found")).select("key", "found.*")


def _possible(size: str, other_size: str, sketch: str, other: str, percent: int) -> Column:
    return may_be_similar(sketch, other, F.col(size), F.col(other_size), percent)


def _nearest_centres(rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Each node (``a``) with the centre (``b``) of most of its bands, among those that it may resemble.

    The centre of a band is the node with the most company in all its bands:
    the original of a group shares more bands, and fuller ones, than its copies
    do among themselves.
    """
    weights = rows.groupBy("node").agg(F.sum(F.log2("n")).alias("weight"))
    weighed = rows.join(maybe_broadcast(weights, weights.count()), "node")
    centres = weighed.groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    met = rows.join(centres, "band").where("node != centre").groupBy("node", "centre").agg(F.count(F.lit(1)).alias("met"))
    mine = nodes.select("node", "size", "sketch")
    theirs = nodes.select(F.col("node").alias("centre"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    theirs = theirs.join(centres.select("centre").distinct(), "centre", "left_semi")
    found = met.join(mine, "node").join(theirs, "centre").where(_possible("size", "size_b", "sketch", "sketch_b", percent))
    found = found.groupBy(F.col("node").alias("a")).agg(F.max(F.struct("met", "centre"))["centre"].alias("b"))
    return found


def _led_pairs(rows: DataFrame, nodes: DataFrame, round_: int, percent: int) -> DataFrame:
    """Nodes of different groups, at least one of them a leader of the band in which they meet.

    A band of up to ``LEADERS`` nodes is compared in full, a larger one with about as many of its nodes.
    After ``ROUNDS`` rounds every node is a leader, so no two groups of a band stay uncompared.
    """
    known = rows.join(nodes.select("node", "size", "sketch"), "node")
    drawn = F.pmod(F.xxhash64("node", F.lit(round_)), F.col("n")) < LEADERS
    led = (known.where(drawn) if round_ <= ROUNDS else known).select("band", *[F.col(c).alias(f"{c}_b") for c in ("node", "part", "size", "sketch")])
    apart = F.col("part") != F.col("part_b") if round_ <= ROUNDS else F.col("part") < F.col("part_b")
    near = apart & _possible("size", "size_b", "sketch", "sketch_b", percent)
    pairs = known.join(led, (known["band"] == led["band"]) & near)
    return pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))


def near_copies(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """The documents that have near copies: the key and ``component``, the smallest key of its group.

    Two documents are near copies if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent.  Documents without near
    copies, and texts that are null or have no word, give no row.  Links are found
    with a high probability; ``jaccard_join`` finds them all, at a higher cost where
    many texts are just below the threshold.  Rows without a
    key are ignored, and rows that repeat a key give one row with the smallest group.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    with small_text_batches(docs.sparkSession):
        return _grouped(docs, width, percent).withColumnRenamed("key", key)


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``key`` and ``component`` of the documents that have near copies."""
    # Filtered afterwards: a filter on what Python returns would run it twice.
    found = _band_rows(docs, width).checkpoint().where("node is not null")
    members = found.select("key", "node")
    nodes = found.drop("key").dropDuplicates(["node"])
    rows = nodes.select("node", F.explode("bands").alias("band"))
    held = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    rows = rows.join(maybe_broadcast(held, held.count()), "band").checkpoint()

    roots = None
    for round_ in range(ROUNDS + 2):
        if round_:
            rows = rows.select("band", "node", "n")
            if roots is not None:
                rows = rows.join(maybe_broadcast(roots, roots.count()), "node", "left")
            rows = rows.withColumn("part", F.coalesce("root", "node") if roots is not None else F.col("node"))
            # Bands that lie within one group by now have nothing left to compare.
            apart = rows.groupBy("band").agg(F.min("part").alias("_a"), F.max("part").alias("_b")).where("_a != _b")
            rows = rows.join(apart.select("band"), "band", "left_semi").select("band", "node", "n", "part").checkpoint()
            pairs = _led_pairs(rows, nodes, round_, percent)
        else:
            pairs = _nearest_centres(rows, nodes, percent)
        new = similar_pairs(docs, members, pairs, lambda t: _identified_sets(t, width), percent).checkpoint()
        if not new.isEmpty():
            roots = connected_components(new if roots is None else new.union(roots))

    if roots is not None:
        members = members.join(maybe_broadcast(roots, roots.count()), "node", "left")
        members = members.select("key", F.coalesce("root", "node").alias("node"))
    groups = members.groupBy("node").agg(F.min("key").alias("component"), F.max("key").alias("_last"))
    groups = groups.where("component != _last").select("node", "component")
    return members.join(groups, "node").groupBy("key").agg(F.min("component").alias("component"))


def _identified_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    for grams in _shingles(texts, width):
        if len(grams):
            grams = np.unique(grams)
            yield set_id(grams), grams
