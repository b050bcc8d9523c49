"""Exact similarity of candidate pairs of shingle sets.

Most pairs that are not similar are told apart without their sets.  A parity
sketch has one bit for every value of a small hash: whether an odd number of the
set's shingles has that value.  A shingle that both sets hold flips the bit in both
sketches, so two sketches differ in at most as many bits as their sets differ in
shingles.  If they differ in more than similar sets may, the pair is dropped, and
no similar pair ever is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import maybe_broadcast

SKETCH_WORDS = 8
SKETCH_TYPE = "struct<" + ", ".join(f"w{k} long" for k in range(SKETCH_WORDS)) + ">"
_SKETCH_BITS = np.uint64(64 * SKETCH_WORDS)
_SCHEMA = pa.schema([("node", pa.int64()), ("form", pa.binary())])


def parity_sketch(shingle_set: np.ndarray) -> np.ndarray:
    """The parity sketch of a set as signed 64-bit words."""
    counts = np.bincount((shingle_set % _SKETCH_BITS).astype(np.int64), minlength=int(_SKETCH_BITS))
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def least_overlap(size: Column, other_size: Column, percent: int) -> Column:
    """The number of common shingles that two similar sets of these sizes have at least."""
    return F.ceil((size + other_size) * percent / (100 + percent) - 1e-9)


def may_be_similar(sketch: str, other: str, size: Column, other_size: Column, percent: int) -> Column:
    """Whether two sets can be similar by their sizes and their sketches, given as column names."""
    differ = [F.bit_count(F.col(f"{sketch}.w{k}").bitwiseXOR(F.col(f"{other}.w{k}"))) for k in range(SKETCH_WORDS)]
    return sum(differ[1:], differ[0]) <= size + other_size - 2 * least_overlap(size, other_size, percent)


def long_sketch(shingle_set: np.ndarray) -> bytes:
    """A parity sketch with at least two bits for every shingle, and a power of two of them."""
    bits = 1 << max(9, int(2 * len(shingle_set) - 1).bit_length())
    counts = np.bincount((shingle_set % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def sketch_distance(one: bytes, other: bytes) -> int:
    """The number of bits in which two sketches differ, the longer one folded to the length of the shorter."""
    one, other = sorted((np.frombuffer(sketch, np.uint64) for sketch in (one, other)), key=len)
    folded = np.bitwise_xor.reduce(other.reshape(-1, len(one)), axis=0)
    return int(np.bitwise_count(one ^ folded).sum())


def packed(shingle_set: np.ndarray) -> bytes:
    """The upper 40 bits of each shingle: enough to compare two sets."""
    return shingle_set.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpacked(tokens: bytes) -> np.ndarray:
    whole = np.zeros((len(tokens) // 5, 8), np.uint8)
    whole[:, :5] = np.frombuffer(tokens, np.uint8).reshape(-1, 5)
    return whole.view(">u8").reshape(-1).astype(np.uint64)


def _with_sets(
    docs: DataFrame,
    holders: DataFrame,
    pairs: DataFrame,
    sets_of: Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]],
    form: Callable[[np.ndarray], bytes],
) -> DataFrame:
    """The pairs with both sets in a binary form, as ``one`` and ``other``."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    keys = holders.join(nodes, "node").groupBy("node").agg(F.min("key").alias("key"))
    keys = keys.select(F.col("key").alias("wanted")).distinct().checkpoint()
    texts = docs.join(maybe_broadcast(keys, keys.count()), docs["key"].eqNullSafe(keys["wanted"]), "left_semi")

    def sets(batches):
        for batch in batches:
            rows = [{"node": n, "form": form(s)} for n, s in sets_of(batch.column(0)) if len(s)]
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    known = texts.select("text").mapInArrow(sets, "node long, form binary")
    # One set of a pair travels with it, once; the other one is met where it lies.
    one = known.select(F.col("node").alias("a"), F.col("form").alias("one"))
    other = known.select(F.col("node").alias("b"), F.col("form").alias("other"))
    return one.join(maybe_broadcast(pairs, pairs.count()), "a").join(other, "b")


def possible_pairs(
    docs: DataFrame,
    holders: DataFrame,
    pairs: DataFrame,
    sets_of: Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]],
    percent: int,
) -> DataFrame:
    """The pairs that sketches as long as their sets require don't rule out.

    ``pairs`` has the sizes ``size_a`` and ``size_b``, too.  A sketch takes a tenth
    of the room of its set, which pays where most pairs are not similar.
    """

    @F.arrow_udf("int")
    def distance(ones: pa.Array, others: pa.Array) -> pa.Array:
        both = zip(ones.to_pylist(), others.to_pylist(), strict=True)
        return pa.array([sketch_distance(one, other) for one, other in both], pa.int32())

    pairs = pairs.checkpoint()
    size, other_size = F.col("size_a"), F.col("size_b")
    allowed = size + other_size - 2 * least_overlap(size, other_size, percent)
    found = _with_sets(docs, holders, pairs, sets_of, long_sketch)
    return found.where(distance("one", "other") <= allowed).select("a", "b")


def similar_pairs(
    docs: DataFrame,
    holders: DataFrame,
    pairs: DataFrame,
    sets_of: Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]],
    percent: int,
) -> DataFrame:
    """The pairs whose sets have a Jaccard similarity of at least ``percent`` per cent.

    ``pairs`` has the node ids ``a`` and ``b``; ``holders`` says which documents
    (``key``) hold a ``node``, and ``sets_of`` yields the nodes of texts with
    their shingle sets.  Only one holder of each node is read again.
    """
    pairs = pairs.select("a", "b").distinct().checkpoint()

    @F.arrow_udf("boolean")
    def similar(ones: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for one, other in zip(ones, others, strict=True):
            one, other = unpacked(one.as_py()), unpacked(other.as_py())
            common = len(np.intersect1d(one, other, assume_unique=True))
            found.append(100 * common >= percent * (len(one) + len(other) - common))
        return pa.array(found, pa.bool_())

    found = _with_sets(docs, holders, pairs, sets_of, packed)
    return found.where(similar("one", "other")).select("a", "b").distinct()
