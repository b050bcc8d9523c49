"""Benchmark passages in documents, found by pigeonhole edit matching.

A test item may occur with up to ``k`` edits, a fixed share of its length.  Cut
into ``k + 1`` pieces, at least one piece must then occur unchanged.  One
automaton finds all pieces of all items in a single pass over a text, and every
hit is verified by the bit-parallel edit distance of Myers between the item and
the text around the hit.

Items and texts are compared by their letters and digits: case, punctuation
and white space do not count.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDIT_SHARE = 0.06
MIN_CHARS = 40
MAX_PASS_CHARS = 20_000_000
_WORD = re.compile(r"[^\W_]+")
_MATCH_DDL = "array<struct<item_id long, edits int, first_word int, n_words int>>"
_MATCH_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int32())])
)


def plain(text: str | None) -> str:
    """The words of a text in lower case with single spaces between them."""
    return " ".join(_WORD.findall((text or "").lower()))


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item in ``edits + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(start, item[start:end]) for start, end in zip(cuts, cuts[1:], strict=False)]


def closest_end(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn some part of the text into the item, and where that part ends.

    The columns of the edit table are kept as bits of two whole numbers, one
    for steps up and one for steps down, so a character costs a few operations.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        across_up = down | (full & ~(diagonal | up))
        across_down = up & diagonal
        if across_up & top:
            edits += 1
        elif across_down & top:
            edits -= 1
        # A part may begin anywhere, so the top row stays at zero.
        across_up, across_down = (across_up << 1) & full, (across_down << 1) & full
        up = across_down | (full & ~(diagonal | across_up))
        down = across_up & diagonal
        best = min(best, (edits, at))
    return best


@dataclass(frozen=True)
class Matcher:
    """Finds the test items, given as id and plain text, in documents."""

    items: list[tuple[int, str]]
    edit_share: float

    def __getstate__(self) -> dict:
        return {"items": self.items, "edit_share": self.edit_share}

    def budget(self, item: str) -> int:
        return int(len(item) * self.edit_share)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(self.items):
            for start, piece in pieces(item, self.budget(item)):
                found.setdefault(piece, []).append((number, start + len(piece) - 1))
        automaton = ahocorasick.Automaton()
        for piece, owners in found.items():
            automaton.add_word(piece, owners)
        automaton.make_automaton()
        return automaton

    def find(self, text: str | None) -> list[dict]:
        """The items in a text, each at its closest place: the first one among equals."""
        words = plain(text)
        if not words or not self.items:
            return []
        tried, best = set(), {}
        for end, owners in self.automaton.iter(words):
            for number, last in owners:
                item = self.items[number][1]
                start, budget = end - last, self.budget(item)
                # Hits on neighbouring diagonals lie in the same stretch of text.
                place = (number, start // (budget + 1))
                if place in tried or best.get(number, (1,))[0] == 0:
                    continue
                tried.add(place)
                if words.startswith(item, max(start, 0)) and start >= 0:
                    found = (0, start + len(item))
                else:
                    begin = max(0, start - 2 * budget)
                    edits, stop = closest_end(item, words[begin : start + len(item) + 2 * budget])
                    found = (edits, begin + stop)
                if found[0] <= budget:
                    best[number] = min(best.get(number, found), found)
        return [self._match(words, number, *best[number]) for number in sorted(best)]

    def _match(self, words: str, number: int, edits: int, end: int) -> dict:
        item_id, item = self.items[number]
        start = max(0, end - len(item))
        first = words.count(" ", 0, start)
        return {
            "item_id": item_id,
            "edits": edits,
            "first_word": first,
            "n_words": words.count(" ", start, end) + 1,
        }


def _matched(text: Column, shared) -> Column:
    @F.arrow_udf(_MATCH_DDL)
    def match(texts: pa.Array) -> pa.Array:
        matcher = shared.value
        return pa.array([matcher.find(text.as_py()) for text in texts], _MATCH_TYPE)

    return match(text)


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_share: float = EDIT_SHARE,
    name: str = "matches",
) -> DataFrame:
    """Add the test items that each document contains: id, edits, first word and number of words.

    Items with fewer than 40 letters, digits and spaces are too common to tell
    anything and are left out, as are null ones.  A benchmark of more than 20
    million characters is matched in several passes, so that what every task
    holds stays bounded.  A null or empty text contains nothing.
    """
    usable = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("item"))
    chars = usable.agg(F.coalesce(F.sum(F.length("item")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(chars / MAX_PASS_CHARS))
    found = []
    for k in range(passes):
        rows = usable.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).dropna().collect()
        items = sorted((row["id"], words) for row in rows if len(words := plain(row["item"])) >= MIN_CHARS)
        found.append(_matched(F.col(text), docs.sparkSession.sparkContext.broadcast(Matcher(items, edit_share))))
    return docs.withColumn(name, F.concat(*found) if len(found) > 1 else found[0])
