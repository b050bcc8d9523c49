"""Documents linked by the Jaccard similarity of their word shingles, exactly.

Candidates come from prefixes.  Put the shingles of every document in one
order, frequent ones last.  Two documents with an overlap of at least a share
``t`` of either set have ``k`` common shingles among their first
``n - ceil(t * n) + k`` ones, for every ``k``.  A document with rare shingles
uses ``k = 1``, the shortest prefix.  Where the prefix holds frequent shingles,
which would pair the document with many strangers, a longer prefix that asks
for more common shingles is cheaper; ``k`` is chosen per document from
estimated frequencies, and a pair must meet the smaller ``k`` of the two.

The result is the connected components of all links, not the links themselves:

1. Documents with equal shingle sets are one node.
2. In a linking round, every node is compared with a few nodes outside its
   component with which it shares many prefix shingles.  This costs time in
   proportion to the documents and joins up groups of near copies.
3. All pairs of nodes from *different* components that share enough prefix
   shingles are compared, so no link is lost, while the pairs inside a large
   group of near copies are never formed.  Parity sketches of the sets drop most
   pairs below the threshold within the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import maybe_broadcast
from marquee.llm.components import connected_components
from marquee.llm.shingles import mixed, set_id, shingle_sets
from marquee.llm.verification import (
    SKETCH_TYPE,
    SKETCH_WORDS,
    least_overlap,
    may_be_similar,
    parity_sketch,
    possible_pairs,
    similar_pairs,
)
from marquee.session import shared_root

WIDTH = 5
PERCENT = 75
LINKING_ROUNDS = 1
PARTNERS = 1
_COUNTERS = 1 << 17
_MAX_SHARED = 8
_HOT = 100_000
# Prefix shingles travel as their upper 48 bits: a false match costs a comparison, not a wrong result.
_TOKEN_BITS = np.uint64(16)
_PLACE = 16


def _least_overlap(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Record batches of tuples of arrays, each holding some tens of thousands of rows."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[0])
        if n >= size:
            yield _joined(held, schema)
            held, n = [], 0
    if held:
        yield _joined(held, schema)


def _joined(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [np.concatenate(part) for part in zip(*held, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Estimated frequency of shingles: the corpus total of the counter that each one falls on.

    The sketch has a fixed size.  Unlike an exact table it can be sent to every task.
    """

    def count(batches):
        seen = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for shingle_set in shingle_sets(batch.column(0), width):
                # Distinct shingles mostly fall on distinct counters; unique() finds the others.
                counters, n = np.unique(shingle_set % np.uint64(_COUNTERS), return_counts=True)
                seen[counters.astype(np.int64)] += n
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["counter", "n"])

    totals = texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(_COUNTERS, np.int64)
    found[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    return found


def ordered_prefix(shingle_set: np.ndarray, frequencies: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set and the number of common shingles that it asks for."""
    size = len(shingle_set)
    frequency = frequencies[(shingle_set % np.uint64(len(frequencies))).astype(np.int64)]
    order = np.lexsort((shingle_set, frequency))
    shortest = size - _least_overlap(size, percent) + 1
    choices = np.arange(1, min(_MAX_SHARED, size - shortest + 1) + 1)
    # What a counter holds beyond the average is taken for the shingle's own frequency.
    strangers = np.cumsum(np.maximum(frequency[order] - 2 * frequencies.mean() - 8, 0))
    shared = int(choices[np.argmin(strangers[shortest - 2 + choices] / choices + choices)])
    return shingle_set[order[: shortest + shared - 1]], shared


def _prefixes(docs: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """One row per node and prefix shingle: ``token``, ``lot``, ``node`` and
    ``place``, the shingle's place in the document's order.

    Very frequent shingles are dealt out in lots, so that no task gets all of one.
    """
    shared_frequencies = docs.sparkSession.sparkContext.broadcast(frequencies)
    kinds = [("token", pa.int64()), ("lot", pa.int32()), ("node", pa.int64()), ("place", pa.int32())]
    schema = pa.schema(kinds)

    def rows(batches):
        known, seen = shared_frequencies.value, set()
        for batch in batches:
            for shingle_set in shingle_sets(batch.column(0), width):
                if not len(shingle_set) or (node := set_id(shingle_set)) in seen:
                    continue
                # Copies met by the same task add nothing.
                seen.add(node)
                prefix, shared = ordered_prefix(shingle_set, known, percent)
                n = len(prefix)
                lots = known[(prefix % np.uint64(len(known))).astype(np.int64)] // _HOT
                lots = np.where(lots > 0, 1 + node % (lots + 1), 0)
                # Place and number asked for share a column: this table is by far the largest.
                places = np.arange(1, n + 1) * _PLACE + shared
                yield (prefix >> _TOKEN_BITS).astype(np.int64), lots, np.full(n, node), places

    return docs.select("text").mapInArrow(
        lambda batches: _batches(rows(batches), schema), "token long, lot int, node long, place int"
    )


def _shared_prefixes(prefixes: DataFrame, sizes: DataFrame) -> DataFrame:
    """The rows whose shingle another node has, too, with ``n``, the number of them; repeats of a node are dropped."""
    same = Window.partitionBy("token", "lot").orderBy("node")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    several = (F.first("node").over(whole) != F.last("node").over(whole)) | (F.col("lot") > 0)
    before = F.lag("node").over(same)
    rows = (
        prefixes.withColumn("_several", several)
        .withColumn("_before", before)
        .withColumn("n", F.count(F.lit(1)).over(whole))
        .where(F.col("_several") & (F.col("_before").isNull() | (F.col("_before") != F.col("node"))))
        .select("token", "node", "n", "place")
    )
    rows = rows.join(maybe_broadcast(sizes, sizes.count()), "node")
    return rows.select(
        "token", "node", "n", "size", (F.col("place") % _PLACE).alias("shared"), F.expr(f"place div {_PLACE}").alias("place")
    )


def _document_sets(width: int) -> Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]]:
    return lambda texts: ((set_id(found), found) for found in shingle_sets(texts, width) if len(found))


def _labelled(rows: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Rows with the component of their node."""
    if roots is None:
        return rows.withColumn("part", F.col("node"))
    rows = rows.join(maybe_broadcast(roots, roots.count()), "node", "left")
    return rows.withColumn("part", F.coalesce("root", "node")).drop("root")


def _open_tokens(rows: DataFrame) -> DataFrame:
    """The rows of shingles that still occur in more than one component."""
    several = rows.groupBy("token").agg(F.min("part").alias("_a"), F.max("part").alias("_b")).where("_a != _b")
    several = several.select("token").checkpoint()
    return rows.join(maybe_broadcast(several, several.count()), "token", "left_semi")


def _similar_sizes(a: str, b: str, percent: int):
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _partners(rows: DataFrame, round_: int, percent: int) -> DataFrame:
    """Pairs of nodes of different components that are probably similar, a few for each node.

    Every shingle names a few of its nodes: its most typical one, whose shingles
    are the most common, and the first ones in orders that all shingles share.
    The shingles of a group of copies so name mostly the same nodes, the
    original text among them.  A node is paired with those that half of its
    shortest prefix names.
    """
    flips = [int(mixed(np.array([PARTNERS * round_ + k + 1], np.uint64)).astype(np.int64)[0]) for k in range(PARTNERS)]
    first = [F.min(F.col("node").bitwiseXOR(F.lit(flip))).bitwiseXOR(F.lit(flip)) for flip in flips]
    nodes = rows.groupBy("node").agg(
        F.first("part").alias("part"), F.first("size").alias("size"), (F.sum(F.log2("n")) / F.first("size")).alias("typical")
    )
    nodes = nodes.checkpoint()
    known = maybe_broadcast(nodes, nodes.count())
    pairs = rows.select("token", "node")
    named = (
        pairs.join(known, "node")
        .groupBy("token")
        .agg(F.array_distinct(F.array(F.max_by("node", "typical"), *first)).alias("named"))
    )
    met = (
        pairs.join(named, "token")
        .select("node", F.explode("named").alias("partner"))
        .where(F.col("node") != F.col("partner"))
        .groupBy("node", "partner")
        .count()
        .join(known, "node")
        .where(F.col("count") * 200 >= F.col("size") * (100 - percent))
        .select("node", "partner", F.col("part").alias("own_part"), F.col("size").alias("own_size"))
    )
    return (
        met.join(known.withColumnRenamed("node", "partner"), "partner")
        .where((F.col("part") != F.col("own_part")) & _similar_sizes("size", "own_size", percent))
        .select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b"))
    )


def _remaining_pairs(rows: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes of different components that share enough prefix shingles.

    Both sizes are known here, and with them the overlap that the pair needs.
    That shortens the prefixes: ``k`` common shingles must stand among the first
    ``size - overlap + k`` of either document.
    """
    rows = rows.join(maybe_broadcast(sketches, sketches.count()), "node")
    names = ("node", "part", "size", "shared", "place", "sketch")
    left = rows.select("token", *[F.col(c).alias(f"{c}_a") for c in names])
    right = rows.select("token", *[F.col(c).alias(f"{c}_b") for c in names])
    overlap = least_overlap(F.col("size_a"), F.col("size_b"), percent)
    asked = F.least("shared_a", "shared_b")
    near = (
        (F.col("part_a") < F.col("part_b"))
        & _similar_sizes("size_a", "size_b", percent)
        & (F.col("place_a") <= F.col("size_a") - overlap + asked)
        & (F.col("place_b") <= F.col("size_b") - overlap + asked)
        & may_be_similar("sketch_a", "sketch_b", F.col("size_a"), F.col("size_b"), percent)
    )
    return (
        left.join(right, (left["token"] == right["token"]) & near)
        .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .agg(
            F.count(F.lit(1)).alias("met"),
            F.min(asked).alias("asked"),
            F.first("size_a").alias("size_a"),
            F.first("size_b").alias("size_b"),
        )
        .where("met >= asked")
        .select("a", "b", "size_a", "size_b")
    )


def similar_documents(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Every document with the component of documents that it is linked to.

    Two documents are linked when their sets of distinct ``width``-word
    shingles, A-Z in lower case, have a Jaccard similarity of at least
    ``percent`` per cent.  A text with fewer words is a single shingle.

    Returns one row per input row: the key, ``n_shingles`` and ``component``,
    the smallest key reachable by links, itself included.  A text that is null
    or has no word is linked with nothing.  Repeated rows are linked like other
    copies.  Other columns of ``docs`` are not used.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    @F.arrow_udf(f"struct<node long, size long, sketch {SKETCH_TYPE}>")
    def measure(texts: pa.Array) -> pa.Array:
        found = [(set_id(s) if len(s) else None, len(s), parity_sketch(s)) for s in shingle_sets(texts, width)]
        words = np.array([row[2] for row in found], np.int64).reshape(-1, SKETCH_WORDS)
        sketch = pa.StructArray.from_arrays([pa.array(w) for w in words.T], [f"w{k}" for k in range(SKETCH_WORDS)])
        columns = [pa.array([row[0] for row in found], pa.int64()), pa.array([row[1] for row in found], pa.int64()), sketch]
        return pa.StructArray.from_arrays(columns, ["node", "size", "sketch"])

    all_members = docs.select("key", measure("text").alias("set")).select("key", "set.*").checkpoint()
    members = all_members.where("node is not null")
    frequencies = shingle_frequencies(docs.select("text"), width)
    sizes = members.select("node", F.col("size").cast("int").alias("size")).distinct()
    rows = _shared_prefixes(_prefixes(docs, frequencies, width, percent), sizes).checkpoint()

    roots = None
    for round_ in range(LINKING_ROUNDS + 1):
        rows = _labelled(rows, roots)
        if roots is not None:
            rows = _open_tokens(rows).checkpoint()
        if round_ < LINKING_ROUNDS:
            pairs = _partners(rows, round_, percent)
        else:
            sketches = rows.select("node").distinct().join(members.select("node", "sketch"), "node")
            pairs = _remaining_pairs(rows, sketches.dropDuplicates(["node"]), percent)
            pairs = possible_pairs(docs, members, pairs, _document_sets(width), percent)
        found = similar_pairs(docs, members, pairs, _document_sets(width), percent)
        roots = connected_components(found if roots is None else found.union(roots))
        rows = rows.drop("part")

    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("key").alias("component"))
    return (
        placed.join(smallest, "root")
        .select("key", "size", "component")
        .union(all_members.where("node is null").select("key", "size", "key"))
        .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component")
    )


def one_per_group(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The documents without near copies: of each linked group, the one with the smallest key stays.

    Rows that repeat a key are told apart by their texts, and of rows that
    repeat both, one stays.  Columns are those of ``docs``.
    """
    marked = docs.withColumn("_document", F.struct(F.col(key), F.xxhash64(text)))
    found = similar_documents(marked, key="_document", text=text, **options)
    stays = F.col("_document") == F.col("component")
    special = found.groupBy("_document").agg(F.count(F.lit(1)).alias("rows"), F.first(stays).alias("stays"))
    special = special.where("not stays or rows > 1").select(F.col("_document").alias("_special"), "stays").checkpoint()
    same = F.col("_document") == F.col("_special")
    kept = marked.join(maybe_broadcast(special, special.count()), same, "left_anti")
    repeated = special.where("stays").select("_special")
    if n := repeated.count():
        again = marked.join(maybe_broadcast(repeated, n), same, "left_semi").dropDuplicates(["_document"])
        kept = kept.union(again)
    return kept.drop("_document")
