"""Live last-seen trending with per-title state.

``views.trending_last_seen`` reads the full table of window counts.  A live job
that runs for months instead keeps, per title, the counts of the windows that
can still get votes and of the last one before them.  ``lag`` is not available
on a stream, so this small state machine runs in ``applyInPandasWithState``;
everything before it (validation, the catalogue join, the window index) is
JVM-side, and each group's rows arrive in Arrow batches that are reduced to
one count per window before the state is touched.

Votes count in whatever order they are read: a vote for an earlier window
corrects that window's count and what the title's next window is compared with.
Without a ``lateness`` every window of a title stays open.  With one, votes for
windows that far behind the title's newest are left out and counted in ``late``
(per title, cumulative).
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.streaming.votes import TIME_COL

STATE_SCHEMA = "counts STRING, late BIGINT"
OUTPUT_SCHEMA = "title_id STRING, window BIGINT, n BIGINT, prev BIGINT, late BIGINT"


def _advance(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, open_windows: int | None = None
) -> Iterator[pd.DataFrame]:
    held, late = state.get if state.exists else ("[]", 0)
    counts: dict[int, int] = dict(json.loads(held))
    # The first window held is closed if a lateness is given: it is only compared with.
    first_open = max(counts) - open_windows if counts and open_windows is not None else None
    changed = set()
    for batch in batches:
        # Plain counting: most titles have few votes, and a pandas grouping costs more than they do.
        for window, n in Counter(batch["window"].tolist()).items():
            if first_open is not None and window < first_open:
                late += n
                continue
            counts[window] = counts.get(window, 0) + n
            changed.add(window)
    # Without a counted vote the newest window is emitted, for its number of late votes.
    changed = changed or {max(counts)}
    rows, before = [], None
    for window in sorted(counts):
        if window in changed or before in changed:
            rows.append((key[0], window, counts[window], counts.get(before, 0), late))
        before = window
    if open_windows is not None:
        closed = [window for window in sorted(counts) if window < max(counts) - open_windows]
        for window in closed[:-1]:
            del counts[window]
    state.update((json.dumps(sorted(counts.items())), late))
    yield pd.DataFrame(rows, columns=["title_id", "window", "n", "prev", "late"])


def live_last_seen_counts(votes: DataFrame, length_seconds: int = 360, lateness_seconds: int | None = None) -> DataFrame:
    """Per (window, title): the window's count so far and the title's previous non-empty count.

    Update-mode output: a window is re-emitted each micro-batch its count or
    the previous one changes.  ``votes`` should already be valid, catalogued
    votes, so the state is bounded by the catalogue and the ``lateness_seconds``.
    """
    length = length_seconds * 1_000_000
    open_windows = None if lateness_seconds is None else -(-lateness_seconds // length_seconds)
    keyed = votes.select(
        "title_id", F.floor(F.unix_micros(F.col(TIME_COL)) / F.lit(length)).cast("bigint").alias("window")
    )

    def advance(key, batches, state):
        return _advance(key, batches, state, open_windows)

    updates = keyed.groupBy("title_id").applyInPandasWithState(
        advance, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return updates.select(
        F.timestamp_micros(F.col("window") * length).alias("window_start"),
        F.timestamp_micros((F.col("window") + 1) * length).alias("window_end"),
        "title_id",
        "n",
        "prev",
        "late",
    )


def live_trending(counts: DataFrame) -> DataFrame:
    """Trending rows of the materialized live counts: n above the previous non-empty window."""
    return counts.where(F.col("n") > F.col("prev")).select("window_start", "window_end", "title_id", "n", "prev")
