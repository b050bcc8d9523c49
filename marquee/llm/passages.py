"""Passages that recur across documents, found paragraph by paragraph.

Line breaks do not mark where a pasted passage begins, so texts are cut by
content: a paragraph starts at a word whose hash is the smallest among its
neighbours.  The same passage is then cut at the same words wherever it stands.

Equal paragraphs share a hash.  Similar ones are found by MinHash banding: the
least hashes of a paragraph's word shingles are its bands.  It has as many as it
takes for two similar paragraphs to share one for certain, so no pair is missed.

Paragraphs that meet in a band are compared by the exact Jaccard similarity of
their shingles, but not all with all, since a frequent phrase fills a band with
strangers.  Short paragraphs that are similar differ at their ends only: a
changed word inside changes too many of their shingles.  They are equal once a few
shingles are trimmed off, so those with a trimmed form in common are compared with
one of them.  Long paragraphs and those that repeat words can differ inside, too.
They are compared with one paragraph of their first bands, and where a band
still holds several groups, in full.  Connected components cluster what is
similar.  Clustered paragraphs that follow each other in several documents make
up a passage, and all but the first holder of each paragraph are told to remove it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import WORD, maybe_broadcast
from marquee.llm.components import connected_components
from marquee.llm.shingles import mixed, shingles, text_blocks, word_hashes
from marquee.session import shared_root, work_dir
from marquee.sources import files

WIDTH = 5
PERCENT = 75
RECALL = 0.98
REACH = 4
MIN_WORDS = 20
MAX_GAP = 25
# Longer paragraphs have too many trimmed forms; they are compared like those that differ inside.
MAX_TRIMMED = 40
_HIGHEST = np.uint64(2**64 - 1)
_STEP = np.uint64(0x2545F4914F6CDD1D)


def tuned_bands(percent: int, recall: float) -> int:
    """Bands of one MinHash value that find a pair of the least similarity with the wanted recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - percent / 100))


def paragraph_starts(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """First words of the paragraphs of texts: their beginnings, and words smaller than their neighbours.

    ``firsts`` has the first word of each text and the number of all words.
    """
    # Texts stand apart, so that words of different ones are no neighbours.
    place = np.arange(len(hashes)) + REACH * np.repeat(np.arange(1, len(firsts)), np.diff(firsts))
    apart = np.full(len(hashes) + REACH * len(firsts), _HIGHEST)
    apart[place] = hashes
    before, behind = (np.minimum.reduce([apart[place + side * k] for k in range(1, REACH + 1)]) for side in (-1, 1))
    # The first of equal words counts, so that a repeated word does not cut everywhere.
    lowest = (before > hashes) & (behind >= hashes)
    lowest[firsts[firsts < len(hashes)]] = True
    return np.flatnonzero(lowest)


def paragraphs(hashes: np.ndarray, firsts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and hashes of the paragraphs with at least a shingle's words, in one text or several."""
    starts = paragraph_starts(hashes, np.array([0, len(hashes)]) if firsts is None else firsts)
    sizes = np.diff(np.append(starts, len(hashes)))
    if not len(starts):
        return starts, sizes, hashes
    place = (np.arange(len(hashes)) - np.repeat(starts, sizes)).astype(np.uint64)
    ids = mixed(np.add.reduceat(mixed(hashes + place * _STEP), starts))
    long = sizes >= WIDTH
    return starts[long], sizes[long], ids[long]


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of its stretch and the place of every value in the given stretches."""
    stretch = np.repeat(np.arange(len(starts)), sizes)
    return stretch, np.arange(len(stretch)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def distinct_values(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of each of the given stretches in rising order, and how many each one has."""
    stretch, place = _stretches(starts, sizes)
    found = values[place]
    order = np.lexsort((found, stretch))
    found, stretch = found[order], stretch[order]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(stretch) != 0) | (found[1:] != found[:-1])
    return found[new], np.bincount(stretch[new], minlength=len(starts))


def with_close_repeats(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether a word occurs again within a shingle, for each of the given paragraphs."""
    stretch, place = _stretches(starts, sizes)
    again = np.zeros(len(place), bool)
    for k in range(1, WIDTH):
        again |= (place - starts[stretch] >= k) & (hashes[place] == hashes[place - k])
    return np.bincount(stretch[again], minlength=len(starts)) > 0


def least_values(grams: np.ndarray, starts: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The bands of paragraphs, one after the other, and the number of them that each paragraph has.

    Similar sets have all but a few shingles in common.  The least common one so
    has only a few before it in either set, and is among this many least ones of both.
    """
    found, n = distinct_values(grams, starts, counts)
    bands = n + (-percent * n) // 100 + 1
    return found[_stretches(np.cumsum(n) - n, bands)[1]], bands


def trimmed_forms(grams: np.ndarray, starts: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Paragraph, hash and number of shingles of what is left when shingles are trimmed off either end.

    At least ``percent`` per cent of the ``counts`` shingles are left.
    """
    most = counts * (100 - percent) // 100
    # Pairs of trims in order of their sum: a paragraph uses the first ones.
    front, back = np.array([(k, n - k) for n in range(int(most.max(initial=0)) + 1) for k in range(n + 1)]).T
    forms = (most + 1) * (most + 2) // 2
    row = np.repeat(np.arange(len(starts)), forms)
    trim = np.arange(len(row)) - np.repeat(np.cumsum(forms) - forms, forms)
    first, left = starts[row] + front[trim], counts[row] - front[trim] - back[trim]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams), dtype=np.uint64)])
    return row, mixed(sums[first + left] - sums[first] + left.astype(np.uint64)), left


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Word hashes, first words of the texts, and the paragraphs of some texts at a time."""
    for data, bounds in text_blocks(column):
        hashes, firsts = word_hashes(data, bounds)
        yield hashes, firsts, *paragraphs(hashes, firsts)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values.astype(np.int64)))


def _paragraph_rows(docs: DataFrame, percent: int) -> DataFrame:
    """One row per paragraph: ``key``, ``start``, ``size``, ``node``, its hash, and ``bands``."""

    @F.arrow_udf("array<struct<start int, size int, node long, bands array<long>>>")
    def cut(texts: pa.Array) -> pa.Array:
        parts, held = [], [np.zeros(0, np.int64)]
        for hashes, firsts, starts, sizes, nodes in _blocks(texts):
            text = np.searchsorted(firsts, starts, "right") - 1
            held.append(np.bincount(text, minlength=len(firsts) - 1))
            values, bands = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            if len(starts):
                values, bands = least_values(shingles(hashes, WIDTH), starts, sizes - WIDTH + 1, percent)
            fields = [pa.array(starts - firsts[text], pa.int32()), pa.array(sizes, pa.int32()), pa.array(nodes.astype(np.int64))]
            parts.append(pa.StructArray.from_arrays([*fields, _lists(values, bands)], ["start", "size", "node", "bands"]))
        ends = pa.array(np.cumsum([0, *np.concatenate(held)]), pa.int32())
        kind = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("node", pa.int64()), ("bands", pa.list_(pa.int64()))])
        return pa.ListArray.from_arrays(ends, pa.concat_arrays(parts) if parts else pa.array([], kind))

    return docs.select("key", F.inline(cut("text")))


def _paragraph_sets(docs: DataFrame) -> DataFrame:
    """``node``, ``n``, the number of different shingles, ``doubled``, ``close`` and ``grams``, the shingles in their order.

    ``doubled`` says whether two neighbouring words occur again in the paragraph,
    and ``close`` whether a word occurs again within a shingle.
    """

    def rows(batches):
        for batch in batches:
            for hashes, _, starts, sizes, nodes in _blocks(batch.column(0)):
                if not len(starts):
                    continue
                nodes, first = np.unique(nodes, return_index=True)
                starts, sizes = starts[first], sizes[first]
                grams, counts = shingles(hashes, WIDTH), sizes - WIDTH + 1
                n = distinct_values(grams, starts, counts)[1]
                doubled = distinct_values(shingles(hashes, 2), starts, sizes - 1)[1] < sizes - 1
                columns = [pa.array(nodes.astype(np.int64)), pa.array(n, pa.int32()), pa.array(doubled)]
                columns.append(pa.array(with_close_repeats(hashes, starts, sizes)))
                columns.append(_lists(grams[_stretches(starts, counts)[1]], counts))
                yield pa.RecordBatch.from_arrays(columns, ["node", "n", "doubled", "close", "grams"])

    return docs.select("text").mapInArrow(rows, "node long, n int, doubled boolean, close boolean, grams array<long>")


def _alike_at_heart(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of paragraphs that are similar since they have a trimmed form in common."""

    def forms(batches):
        for batch in batches:
            grams = batch.column(2)
            ends = grams.offsets.to_numpy()
            values = grams.values.to_numpy().view(np.uint64)
            row, found, left = trimmed_forms(values, ends[:-1].astype(np.int64), np.diff(ends).astype(np.int64), percent)
            columns = [pa.array(found.astype(np.int64)), batch.column(0).take(row), batch.column(1).take(row), pa.array(left, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["form", "node", "n", "left"])

    short = sets.where((F.size("grams") == F.col("n")) & (F.col("n") <= MAX_TRIMMED)).select("node", "n", "grams")
    rows = short.mapInArrow(forms, "form long, node long, n int, left int")
    # What is similar to any paragraph of the same trimmed form is similar to the shortest one.
    met = rows.groupBy("form").agg(
        F.min_by("node", "n").alias("low"), F.min("n").alias("n_low"), F.min("node").alias("_a"), F.max("node").alias("_b")
    )
    met = met.where("_a != _b").select("form", "low", "n_low").checkpoint()
    alike = F.col("left") * 100 >= (F.col("n") + F.col("n_low") - F.col("left")) * percent
    pairs = rows.join(maybe_broadcast(met, met.count()), "form").where((F.col("node") != F.col("low")) & alike)
    return pairs.select(F.col("low").alias("a"), F.col("node").alias("b")).distinct()


def _alike(percent: int) -> Column:
    """Whether the shingles ``grams`` and ``grams_b`` are similar, of which ``n`` and ``n_b`` are different."""
    sizes = F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent
    common = F.size(F.array_intersect("grams", "grams_b"))
    return sizes & (common * 100 >= (F.col("n") + F.col("n_b") - common) * percent)


def _can_differ_inside(percent: int) -> Column:
    """Whether two paragraphs can be similar without a trimmed form in common.

    A difference inside takes seven shingles, at least, unless words are repeated.
    """
    long = (F.least("n", "n_b") - 3) * (100 - percent) >= 7 * percent
    return F.col("doubled") | F.col("doubled_b") | (F.col("close") & F.col("close_b")) | long


def _near_clusters(docs: DataFrame, bands: int, percent: int, rows: DataFrame | None = None) -> DataFrame:
    """``node`` and ``root`` of different but similar paragraphs.

    ``rows`` are the paragraphs of ``docs``, if they are at hand.
    """
    rows = _paragraph_rows(docs, percent) if rows is None else rows
    rows = rows.select("node", F.posexplode("bands").alias("rank", "band"))
    same = Window.partitionBy("band")
    met = rows.withColumn("_a", F.min("node").over(same)).withColumn("_b", F.max("node").over(same)).where("_a != _b")
    rows = met.select("band", "node", "rank").distinct().checkpoint()
    nodes = rows.select("node").distinct().checkpoint()
    sets = _paragraph_sets(docs).join(maybe_broadcast(nodes, nodes.count()), "node")
    sets = sets.dropDuplicates(["node"]).checkpoint()
    links = _alike_at_heart(sets, percent)

    # Even with repeated words, smaller sets are not similar if they differ inside.
    rows = rows.join(sets.where(F.col("doubled") | (F.col("n") * (100 - percent) >= 3 * percent)), "node")
    traits = ["node", "n", "doubled", "close", "grams"]
    first = rows.where(F.col("rank") < bands)
    chosen = first.groupBy("band").agg(F.min(F.struct(*traits)).alias("one"))
    chosen = chosen.select("band", *[F.col(f"one.{name}").alias(f"{name}_b") for name in traits])
    pairs = first.join(chosen, "band").where((F.col("node") != F.col("node_b")) & _can_differ_inside(percent) & _alike(percent))
    roots = connected_components(links.union(pairs.select("node", "node_b")))

    rows = rows.join(maybe_broadcast(roots, roots.count()), "node", "left").withColumn("part", F.coalesce("root", "node"))
    apart = rows.groupBy("band").agg(F.min("part").alias("_a"), F.max("part").alias("_b")).where("_a != _b").select("band")
    rows = rows.join(apart, "band", "left_semi").select("band", "part", *traits).checkpoint()
    # The work is in the pairs and not in the bytes, so the number of tasks is given.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = rows.select("band", *[F.col(name).alias(f"{name}_b") for name in ("part", *traits)]).repartition(tasks, "band")
    near = (F.col("part") < F.col("part_b")) & _can_differ_inside(percent) & _alike(percent)
    pairs = rows.repartition(tasks, "band").join(others, (rows["band"] == others["band"]) & near)
    pairs = pairs.select("node", "node_b").distinct().checkpoint()
    return roots if pairs.isEmpty() else connected_components(pairs.union(roots))


def _long_enough(found: DataFrame, min_words: int) -> DataFrame:
    """The clustered paragraphs inside passages of ``min_words`` words that another document holds, with ``original``.

    There are two signs of such a passage, and neither compares documents in
    pairs: a run of clusters that reaches the length and stands in several
    documents, and neighbours of that length that all stand in the cluster's
    first holder (for the first holder itself, in the last one).  The second
    bridges edited words, the first holds where single paragraphs also stand elsewhere.
    """
    holders = found.groupBy("cluster").agg(F.min("key").alias("_first"), F.max("key").alias("_last"), F.min("size").alias("_least"))
    rows = found.join(holders.where("_first != _last"), "cluster")
    rows = rows.withColumn("_mate", F.when(F.col("key") == F.col("_first"), F.col("_last")).otherwise(F.col("_first")))

    def apart(window):
        gap = F.col("start") - F.lag(F.col("start") + F.col("size")).over(window)
        return F.coalesce((gap > MAX_GAP).cast("long"), F.lit(0))

    # Places count the words of clustered paragraphs; a gap puts the next one out of reach.
    in_text = Window.partitionBy("key").orderBy("start", "cluster")
    so_far = in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_step", F.col("_least") + apart(in_text) * min_words)
    rows = rows.withColumn("_place", F.sum("_step").over(so_far) - F.col("_least"))
    by_place = Window.partitionBy("key").orderBy("_place")
    ahead, behind = by_place.rangeBetween(0, min_words - 1), by_place.rangeBetween(1 - min_words, 0)
    run = F.when(F.sum("_least").over(ahead) >= min_words, F.xxhash64(F.collect_list("cluster").over(ahead)))

    with_mate = Window.partitionBy("key", "_mate").orderBy("start", "cluster")
    rows = rows.withColumn("_run", run).withColumn("_new", apart(with_mate))
    rows = rows.withColumn("_part", F.sum("_new").over(with_mate.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rows = rows.withColumn("_shared", F.sum("size").over(Window.partitionBy("key", "_mate", "_part")))
    rows = rows.select("key", "start", "size", "cluster", "_mate", "_place", "_run", "_shared").checkpoint()

    runs = rows.where("_run is not null").groupBy("_run").agg(F.min("key").alias("_a"), F.max("key").alias("_b"))
    runs = runs.where("_a != _b").select("_run", F.lit(1).alias("_known")).checkpoint()
    rows = rows.join(maybe_broadcast(runs, runs.count()), "_run", "left")
    with_its_mate = F.col("_shared") >= min_words
    rows = rows.withColumn("_long", F.max("_known").over(behind).isNotNull() | with_its_mate)
    rows = rows.withColumn("_holder", F.when(with_its_mate, F.least("key", "_mate")).otherwise(F.col("key")))
    rows = rows.select("key", "start", "size", "cluster", "_long", "_holder").checkpoint()
    originals = rows.where("_long").groupBy("cluster").agg(F.min("_holder").alias("original"), F.max("key").alias("_last"))
    originals = originals.where("original != _last").select("cluster", "original").checkpoint()
    rows = rows.join(maybe_broadcast(originals, originals.count()), "cluster")
    return rows.where(F.col("_long") | (F.col("key") == F.col("original"))).select("key", "start", "size", "original")


def _passages(rows: DataFrame) -> DataFrame:
    """Neighbouring paragraphs of a document that have the same original, as one row."""
    in_text = Window.partitionBy("key").orderBy("start", "original")
    gap = F.col("start") - F.lag(F.col("start") + F.col("size")).over(in_text)
    same = (gap <= MAX_GAP) & (F.col("original") == F.lag("original").over(in_text))
    return (
        rows.withColumn("_new", F.when(same, 0).otherwise(1))
        .withColumn("_passage", F.sum("_new").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("key", "_passage")
        .agg(
            F.min("start").alias("first_word"),
            (F.max(F.col("start") + F.col("size")) - F.min("start")).alias("n_words"),
            F.first("original").alias("original"),
        )
        .select("key", "first_word", "n_words", "original", (F.col("key") != F.col("original")).alias("removed"))
    )


def repeated_passages(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    percent: int = PERCENT,
    recall: float = RECALL,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in several documents.

    Returns one row per document and passage: the key, ``first_word`` (from 0)
    and ``n_words``, ``original``, the smallest key that holds the passage, and
    ``removed``, false only where the document is the original itself.  A
    passage whose paragraphs have different originals is returned in parts,
    which may be shorter than ``min_words``, so that one copy of each paragraph
    stays.  The outermost words of a passage may be left out, up to one
    paragraph on either side.

    ``recall`` sets how many bands are looked through before the rest is compared
    in full: it changes the time that this takes and not what is found.

    Null and empty texts have no passages.  Rows without a key are ignored, and
    rows with the same key count as one document, so they do not repeat each
    other.  Other columns of ``docs`` are not used.
    """
    spark = docs.sparkSession
    shared_root(spark)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    folder = work_dir(spark, "paragraphs")
    _paragraph_rows(docs, percent).write.parquet(folder)
    rows = spark.read.parquet(folder)
    near = _near_clusters(docs, tuned_bands(percent, recall), percent, rows)
    roots = near.select("root").distinct().select(F.col("root").alias("node"), "root")
    near = near.union(roots).select("node", F.col("root").alias("cluster"))
    near = near.checkpoint()
    equal = Window.partitionBy("node")
    rows = rows.drop("bands").withColumn("_a", F.min("key").over(equal)).withColumn("_b", F.max("key").over(equal))
    rows = rows.join(maybe_broadcast(near, near.count()), "node", "left").where("_a != _b or cluster is not null")
    found = rows.select("key", "start", "size", F.coalesce("cluster", "node").alias("cluster")).distinct().checkpoint()
    files.remove_own_folder(spark, folder)
    return _passages(_long_enough(found, min_words)).withColumnRenamed("key", key)


def without_passages(text: Column, passages: Column) -> Column:
    """The text without the given passages, an array of structs of ``first_word`` and ``n_words``."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_words(*(v.as_py() for v in row)) for row in zip(texts, spans, strict=True)], pa.string())

    return cut(text, passages)


def cut_words(text: str | None, passages: list[dict] | None) -> str | None:
    """Leave out runs of words, each with the white space behind it."""
    if not text or not passages:
        return text
    starts = [word.start() for word in re.finditer(WORD, text)] + [len(text)]
    kept, done = [], 0
    for span in sorted(passages, key=lambda span: span["first_word"]):
        kept.append(text[done : starts[span["first_word"]]])
        done = max(done, starts[span["first_word"] + span["n_words"]])
    return "".join([*kept, text[done:]])
