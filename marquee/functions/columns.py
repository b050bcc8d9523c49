"""Column expressions shared by the jobs.

All of them are built from Spark SQL functions, so they run inside whole-stage
code generation and never leave the JVM.  Time helpers work on epoch
arithmetic and therefore give UTC results whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit categories that make a credit a cast credit (exact, case-sensitive).
CAST_CATEGORIES = ("actor", "actress", "self")

# Status shown for a person with no recorded death year.
ALIVE_TEXT = "Still alive!"

# Separator of packed lists and of "title%rating" page values.
PACK_SEP = "%"

# Separator of "title&score" counter keys.
KEY_SEP = "&"

# A readable score: optional sign, digits, optional fraction.
SCORE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

MICROS_PER_SECOND = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Exact integer arithmetic


def floor_div(a: Column, b: Column | int) -> Column:
    """floor(a / b) for integral a and positive integral b, exact in bigint."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def round_half_up_ratio(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator + 1/2) for integral inputs, evaluated exactly."""
    return floor_div(numerator * 2 + denominator, denominator * 2)


def tenths(value: Column) -> Column:
    """A value with at most one decimal as a whole number of tenths."""
    return F.round(value * 10).cast("bigint")


# --------------------------------------------------------------------------
# Credits


def is_cast_exact(category: str | Column = "category") -> Column:
    """Category is exactly actor, actress or self."""
    return col(category).isin(*CAST_CATEGORIES)


def is_cast_contains(category: str | Column = "category") -> Column:
    """Category is exactly actor, or contains actress or self (case-sensitive)."""
    c = col(category)
    return (c == "actor") | c.contains("actress") | c.contains("self")


# --------------------------------------------------------------------------
# Titles


def genre_list(genres: str | Column = "genres") -> Column:
    """Distinct non-empty elements of a comma list; null stays null."""
    parts = F.split(col(genres), ",", -1)
    return F.array_distinct(F.filter(parts, lambda g: g != ""))


def comma_list(genres: str | Column = "genres") -> Column:
    """All elements of a comma list in file order; null stays null."""
    return F.split(col(genres), ",", -1)


def title_rating_text(title: str | Column, rating: str | Column) -> Column:
    """'title%rating' with the rating to one decimal, e.g. 'Alpha%10.0'."""
    return F.concat(col(title), F.lit(PACK_SEP), plain_one_decimal(rating))


def plain_one_decimal(value: str | Column) -> Column:
    """A rating as text with exactly one decimal and no grouping, e.g. '10.0'."""
    return col(value).cast("decimal(12,1)").cast("string")


# --------------------------------------------------------------------------
# People


def life_status(death_year: str | Column = "death_year") -> Column:
    """The death year as text, or 'Still alive!' when none is recorded."""
    return F.coalesce(col(death_year).cast("string"), F.lit(ALIVE_TEXT))


# --------------------------------------------------------------------------
# Packed lists


def pack_list(items: str | Column) -> Column:
    """Join non-empty items with '%' (no leading, trailing or doubled '%')."""
    return F.array_join(F.filter(col(items), lambda x: x != ""), PACK_SEP)


def unpack_list(packed: str | Column) -> Column:
    """Split a packed list back into its non-empty items, in order."""
    return F.filter(F.split(col(packed), PACK_SEP, -1), lambda x: x != "")


# --------------------------------------------------------------------------
# Votes


def score_text(score: str | Column = "score") -> Column:
    """Whole scores without a fraction ('8', '-1'), others as shortest decimal ('7.5')."""
    s = col(score)
    whole = s.try_cast("bigint").cast("string")
    return F.when(s == F.floor(s), whole).otherwise(s.cast("string"))


def composite_key(title_id: str | Column, score: str | Column) -> Column:
    """'title&score' counter key."""
    return F.concat(col(title_id), F.lit(KEY_SEP), score_text(score))


def key_title(key: str | Column) -> Column:
    """Title part of a 'title&score' key (everything before the last '&')."""
    return F.regexp_extract(col(key), r"^(.*)&[^&]*$", 1)


def key_score(key: str | Column) -> Column:
    """Score part of a 'title&score' key (after the last '&')."""
    return F.substring_index(col(key), KEY_SEP, -1).try_cast("double")


def vote_fields(line: str | Column, tab_runs: bool = False) -> Column:
    """Tab-separated fields of a raw vote line; trailing empty fields kept."""
    return F.split(col(line), "\t+" if tab_runs else "\t", -1)


def parse_score(text: Column) -> Column:
    """A decimal number, ignoring surrounding spaces and carriage returns; else null."""
    cleaned = F.regexp_replace(text, r"^[ \r]+|[ \r]+$", "")
    return F.when(cleaned.rlike(SCORE_PATTERN), cleaned.try_cast("double"))


def parse_vote_line(line: str | Column = "line", tab_runs: bool = False) -> tuple[Column, Column]:
    """(title_id, score) of a raw 'title_id<TAB>score' line.

    title_id is the first field as given, null when empty; score is the
    second field when readable, else null.  Later fields are ignored.
    """
    fields = vote_fields(line, tab_runs)
    first = F.get(fields, 0)
    title_id = F.when(first != "", first)
    score = parse_score(F.get(fields, 1))
    return title_id, score


def is_valid_vote(title_id: str | Column = "title_id", score: str | Column = "score") -> Column:
    return col(title_id).isNotNull() & col(score).isNotNull()


# --------------------------------------------------------------------------
# Time


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def minute_of_hour(ts: str | Column) -> Column:
    """Minute of the hour (0-59) of a timestamp in UTC."""
    minutes = floor_div(epoch_micros(ts), 60 * MICROS_PER_SECOND)
    return F.pmod(minutes, F.lit(60)).cast("int")


def utc_day(ts: str | Column) -> Column:
    """Date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(epoch_micros(ts), 86_400 * MICROS_PER_SECOND).cast("int"))


def window_end_seconds(ts: str | Column, length_seconds: int) -> Column:
    """Epoch second at which the epoch-aligned tumbling window of ``ts`` ends."""
    length = length_seconds * MICROS_PER_SECOND
    start = floor_div(epoch_micros(ts), length) * length
    return floor_div(start + length, MICROS_PER_SECOND)


def label_from_epoch_seconds(seconds: Column) -> Column:
    """UTC time cut to the minute as 'yyyy-MM-ddTHH_mm'."""
    day = F.date_from_unix_date(floor_div(seconds, 86_400).cast("int"))
    hour = floor_div(F.pmod(seconds, F.lit(86_400)), 3_600)
    minute = floor_div(F.pmod(seconds, F.lit(3_600)), 60)
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit("_"),
        F.lpad(minute.cast("string"), 2, "0"),
    )


def window_label(ts: str | Column, length_seconds: int = 300) -> Column:
    """Folder label of the tumbling window holding ``ts``: its end, to the minute."""
    return label_from_epoch_seconds(window_end_seconds(ts, length_seconds))


def window_end_label(window_end: str | Column) -> Column:
    """Folder label of a window given its end timestamp."""
    return label_from_epoch_seconds(F.unix_seconds(col(window_end)))
