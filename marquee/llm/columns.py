"""Expressions shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
_BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for a null text."""
    return F.size(words(text)).cast("long")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the evaluation fold, by the CRC-32 of its id as text.

    A null id belongs to no fold.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def maybe_broadcast(rows: DataFrame, count: int) -> DataFrame:
    """A broadcast hint for a narrow table that was counted and is small; Spark shuffles larger ones."""
    return F.broadcast(rows) if count <= _BROADCAST_ROWS else rows
