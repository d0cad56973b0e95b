"""Streaming jobs over the activity log and its raw files.

Windowed counts and per-user state are update-mode aggregations written to
a changelog sink; the state a watermark allows to drop (windows older than
the 7-day lateness bound) is dropped by Spark. The fact and the duplicate-free
event stream are append-only: a new row is emitted once, when first seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar import schemas as S
from playstar.functions.coerce import convert
from playstar.plans import star
from playstar.plans.events import is_play

LATENESS = "7 days"


# ---- windowed counts ---------------------------------------------------------


def top_songs_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most played (artist, song) of each window, ties by text."""
    w = Window.partitionBy("window_start").orderBy(F.col("plays").desc(), "artist", "song")
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "window_start", "rank", "artist", "song", F.col("plays").cast("long")
    )


# ---- per-user state ----------------------------------------------------------

def user_level_state(events: DataFrame) -> DataFrame:
    """Per user: the level of the latest row (ties: greatest level text),
    that ts, and the user's row count. State is one row per user."""
    value, bad = convert(F.col("userId"), T.IntegerType())
    users = events.where((F.col("userId") != "") & ~bad).withColumn("user_id", value)
    return users.groupBy("user_id").agg(
        F.max(F.struct("ts", "level")).alias("last"),
        F.count(F.lit(1)).alias("events"),
    ).select("user_id", F.col("last.level").alias("level"), F.col("last.ts").alias("last_ts"),
             F.col("events").cast("long"))


# ---- append-only streams -------------------------------------------------------


# ---- gap sessions with per-user state --------------------------------------------

SESSION_OUTPUT = (
    "user_id int, session_start long, session_end long, events long, plays long, removed boolean"
)
SESSION_STATE = "starts array<long>, ends array<long>, events array<long>, plays array<long>"


def _session_updater(gap_ms: int):
    # Built inside a function so the state function ships to Python workers
    # by value; it needs only pandas.
    import pandas as pd

    def update(key, batches, state):
        (user_id,) = key
        if state.hasTimedOut:
            # every session of this user is closed and was emitted already
            state.remove()
            return
        sessions = []
        if state.exists:
            starts, ends, events, plays = state.get
            sessions = [list(s) for s in zip(starts, ends, events, plays)]
        before = {s[0] for s in sessions}
        for pdf in batches:
            # Runs of events without a gap, found for a whole Arrow batch at once.
            own = pdf.sort_values("ts")
            run = own["ts"].diff().ge(gap_ms).cumsum()
            runs = own.groupby(run).agg(start=("ts", "min"), end=("ts", "max"), n=("ts", "size"), plays=("is_play", "sum"))
            sessions += runs.astype("int64").values.tolist()
        sessions.sort()
        merged = []
        for s in sessions:
            if merged and s[0] - merged[-1][1] < gap_ms:
                last = merged[-1]
                last[1] = max(last[1], s[1])
                last[2] += s[2]
                last[3] += s[3]
            else:
                merged.append(s)
        after = {s[0] for s in merged}
        rows = [(user_id, s[0], s[1], s[2], s[3], False) for s in merged]
        rows += [(user_id, start, None, None, None, True) for start in sorted(before - after)]
        # sessions that no event at or after the watermark can reach are final
        watermark = state.getCurrentWatermarkMs()
        open_sessions = [s for s in merged if s[1] + gap_ms > watermark]
        if open_sessions:
            state.update(tuple(list(col) for col in zip(*open_sessions)))
            state.setTimeoutTimestamp(max(s[1] for s in open_sessions) + gap_ms)
        else:
            state.remove()
        yield pd.DataFrame(rows, columns=["user_id", "session_start", "session_end", "events", "plays", "removed"])

    return update
