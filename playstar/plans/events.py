"""Shared views of the activity log used by the reports.

The log is delivered at least once: a line can arrive again, possibly in a
later daily file. Reports over *events* therefore count rows equal in every
column but ``log_file`` once. Duplicate removal is a hash aggregate over the
18 log columns; it is partially applied before the shuffle, and because the
grouping key includes the user and the time, no single key dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar import schemas as S
from playstar.functions.coerce import convert
from playstar.functions.timefns import utc_date_of_millis

PLAY_PAGE = "NextSong"


def unique_events(listen_events: DataFrame) -> DataFrame:
    """One row per distinct event (log_file ignored)."""
    return listen_events.select(*S.LOG_COLUMNS).distinct()


def with_user(events: DataFrame) -> DataFrame:
    """Adds ``user_id`` (userId as an int; '' means no user) and
    ``event_date`` (UTC date of ts). Rows whose userId is neither '' nor a
    whole number are left out."""
    value, bad = convert(F.col("userId"), T.IntegerType())
    return events.where(~bad).select("*", value.alias("user_id"), utc_date_of_millis("ts").alias("event_date"))


def user_events(listen_events: DataFrame) -> DataFrame:
    """Distinct events with ``user_id`` and ``event_date``."""
    return with_user(unique_events(listen_events))


def is_play() -> F.Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def unique_plays(listen_events: DataFrame) -> DataFrame:
    """Distinct song-play events. The page filter is applied before the
    duplicate removal so it reaches the scan."""
    return unique_events(listen_events.where(is_play()))


def unique_plays_with(listen_events: DataFrame, *columns: str) -> DataFrame:
    """``unique_plays`` with these columns only. The others, long texts mostly,
    tell events apart by a 64-bit hash, so they are not shuffled."""
    others = [c for c in S.LOG_COLUMNS if c not in columns]
    # The hash passes over nulls, so it is told where they are.
    rest = F.xxhash64(*others, *[F.isnull(c) for c in others]).alias("_rest")
    return listen_events.where(is_play()).select(*columns, rest).distinct().select(*columns)


# Check statements (DuckDB dialect) of the shared event views, composed
# into the reports' check statements.
_LOG_COLUMN_LIST = ", ".join(S.LOG_COLUMNS)

UNIQUE_EVENTS_SQL = f"unique_events AS (SELECT DISTINCT {_LOG_COLUMN_LIST} FROM listen_events)"

USER_EVENTS_SQL = f"""{UNIQUE_EVENTS_SQL},
user_events AS (
  SELECT *, CAST(NULLIF(userId, '') AS INTEGER) AS user_id,
         CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
  FROM unique_events
  WHERE userId = '' OR (regexp_full_match(userId, '-?[0-9]+')
                        AND TRY_CAST(userId AS BIGINT) BETWEEN -2147483648 AND 2147483647)
)"""
