"""Order-dependent views of the log: duplicate deliveries, late files,
repeated listens, song-to-song transitions, gap-based sessions and level
histories.

Transitions and level histories use the range-partitioned operators of
``operators.sequence`` rather than windows partitioned by user or session, so
one very active user or very long session is split over many tasks instead of
running in one. Gap sessions count events per time slot before ordering them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.functions.timefns import date_from_file_name, millis_to_timestamp, utc_date_of_millis
from playstar.operators.sequence import carry_forward, position_rows, with_neighbour
from playstar.plans.events import is_play

SESSION_GAP_MS = 1_800_000


def dedup_log_events(listen_events: DataFrame) -> DataFrame:
    """One row per distinct event with the earliest file it arrived in (the
    least file name, names being dated) and its number of copies."""
    return listen_events.groupBy(*S.LOG_COLUMNS).agg(
        F.min("log_file").alias("log_file"),
        F.count(F.lit(1)).cast("long").alias("copies"),
    )


def late_arrivals_report(listen_events: DataFrame) -> DataFrame:
    """Per daily file: rows, rows whose event date precedes the file's date,
    and the greatest lateness in days."""
    lateness = F.datediff(date_from_file_name("log_file"), utc_date_of_millis("ts"))
    return listen_events.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lateness > 0).alias("late_rows"),
        F.max(F.when(lateness > 0, lateness).otherwise(0)).alias("max_days_late"),
    ).select("log_file", date_from_file_name("log_file").alias("file_date"), F.col("rows").cast("long"),
             F.col("late_rows").cast("long"), F.col("max_days_late").cast("int"))


def repeat_listens(user_plays: DataFrame, min_plays: int = 5) -> DataFrame:
    """(user, artist, song) texts played at least ``min_plays`` times."""
    return user_plays.where(F.col("user_id").isNotNull()).groupBy("user_id", "artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    ).where(F.col("plays") >= min_plays).select(
        "user_id", "artist", "song", F.col("plays").cast("long"), F.col("first_ts").cast("long"),
        F.col("last_ts").cast("long"),
    )


def next_song_transitions(unique_plays: DataFrame) -> DataFrame:
    """Counts of (artist, song) followed directly by (artist, song) within a
    session, plays ordered by ts, itemInSession, artist, song. The next play
    is found with the range-partitioned sequence operator, so a very long
    session is spread over many tasks."""
    plays = unique_plays.select("sessionId", "ts", "itemInSession", "artist", "song", F.lit(1).alias("_one"))
    positioned = position_rows(plays, ["sessionId"], ["ts", "itemInSession", "artist", "song"])
    pairs = with_neighbour(positioned, ["sessionId"], ["artist", "song", "_one"], "next").where(
        F.col("next__one").isNotNull()
    )
    return pairs.groupBy(
        F.col("artist").alias("from_artist"), F.col("song").alias("from_song"),
        F.col("next_artist").alias("to_artist"), F.col("next_song").alias("to_song"),
    ).agg(F.count(F.lit(1)).cast("long").alias("transitions"))


def sessionize_by_gap(user_events: DataFrame, gap_ms: int = SESSION_GAP_MS,
                      with_app_sessions: bool = True) -> DataFrame:
    """Per user, a new session at the first event and after every gap of
    ``gap_ms`` or more; one row per session.

    Events of one user within one slot of ``gap_ms`` always share a session,
    so they are first counted per slot and app session. Only those counts are
    put in order, which keeps even a very active user's part small."""
    slot = F.col("ts") - F.pmod("ts", F.lit(gap_ms))
    slots = user_events.where(F.col("user_id").isNotNull()).groupBy(
        "user_id", slot.alias("slot"), *(["sessionId"] if with_app_sessions else [])
    ).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), F.count_if(is_play()).alias("plays"),
    )
    in_order = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("first_ts") - F.max("last_ts").over(before)
    starts = slots.withColumn("start", F.when(gap.isNull() | (gap >= gap_ms), F.col("first_ts")))
    sessions = starts.withColumn("session_start", F.max("start").over(so_far).cast("long"))
    aggs = [
        F.max("last_ts").cast("long").alias("session_end"),
        F.sum("events").cast("long").alias("events"),
        F.sum("plays").cast("long").alias("plays"),
    ]
    if with_app_sessions:
        aggs.append(F.count_distinct("sessionId").cast("long").alias("app_sessions"))
    return sessions.groupBy("user_id", "session_start").agg(*aggs)


def users_level_history(typed_events: DataFrame) -> DataFrame:
    """Per user, maximal runs of consecutive events (by ts, itemInSession,
    level) at one level, with the start of the next run as ``valid_to``.

    Runs are found with the range-partitioned sequence operators: each
    event's previous level marks run starts, each run start is carried
    forward to the run's events, and each run's successor is the next run
    of the same user. Run keys are global row positions, so two runs that
    start at the same millisecond stay apart."""
    events = typed_events.where(F.col("user_id").isNotNull()).select(
        "user_id", "level", "ts", "itemInSession", F.lit(1).alias("_one")
    )
    positioned = position_rows(events, ["user_id"], ["ts", "itemInSession", "level"])
    with_prev = with_neighbour(positioned, ["user_id"], ["level", "_one"], "previous")
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev__one").isNull() | ~F.col("prev_level").eqNullSafe(F.col("level")),
            F.struct("_pid", "_pos"),
        ),
    )
    runs = carry_forward(starts, ["user_id"], "_start", "_run").groupBy("user_id", "_run").agg(
        F.first("level").alias("level"), F.min("ts").alias("_from"), F.count(F.lit(1)).alias("events")
    )
    ordered_runs = position_rows(runs, ["user_id"], ["_run"])
    with_next = with_neighbour(ordered_runs, ["user_id"], ["_from"], "next")
    return with_next.select(
        "user_id", "level",
        millis_to_timestamp("_from").alias("valid_from"),
        millis_to_timestamp("next__from").alias("valid_to"),
        F.col("events").cast("long"),
    )


# --------------------------------------------------------------------------
# Check statements (DuckDB dialect) over the decoded input tables.
# --------------------------------------------------------------------------

_COLS = ", ".join(S.LOG_COLUMNS)

DEDUP_LOG_EVENTS_SQL = f"""
SELECT {_COLS}, MIN(log_file) AS log_file, COUNT(*) AS copies FROM listen_events GROUP BY {_COLS}
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH r AS (
  SELECT log_file, CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
         CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
  FROM listen_events
)
SELECT log_file, ANY_VALUE(file_date) AS file_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE event_date < file_date) AS late_rows,
       CAST(COALESCE(MAX(file_date - event_date) FILTER (WHERE event_date < file_date), 0) AS INTEGER)
         AS max_days_late
FROM r GROUP BY 1
"""


def _repeat_listens_sql() -> str:
    from playstar.plans.events import USER_EVENTS_SQL

    return f"""
WITH {USER_EVENTS_SQL}
SELECT user_id, artist, song, COUNT(*) AS plays, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM user_events WHERE page = 'NextSong' AND user_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 5
"""


def _transitions_sql() -> str:
    return f"""
WITH plays AS (SELECT DISTINCT {_COLS} FROM listen_events WHERE page = 'NextSong'),
seq AS (
  SELECT artist AS from_artist, song AS from_song,
         lead(artist) OVER w AS to_artist, lead(song) OVER w AS to_song,
         lead(1) OVER w AS has_next
  FROM plays
  WINDOW w AS (PARTITION BY sessionId ORDER BY ts ASC NULLS FIRST, itemInSession ASC NULLS FIRST,
               artist ASC NULLS FIRST, song ASC NULLS FIRST)
)
SELECT from_artist, from_song, to_artist, to_song, COUNT(*) AS transitions
FROM seq WHERE has_next IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def _sessionize_sql() -> str:
    from playstar.plans.events import USER_EVENTS_SQL

    return f"""
WITH {USER_EVENTS_SQL},
marked AS (
  SELECT user_id, ts, page, sessionId,
         CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= 1800000 THEN 1 ELSE 0 END AS new_s
  FROM user_events WHERE user_id IS NOT NULL
),
numbered AS (
  SELECT *, SUM(new_s) OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM marked
)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays, COUNT(DISTINCT sessionId) AS app_sessions
FROM numbered GROUP BY user_id, s
"""


def _level_history_sql() -> str:
    from playstar.plans.star import TYPED_EVENTS_SQL

    return f"""
WITH {TYPED_EVENTS_SQL},
ev AS (SELECT userId AS user_id, level, ts, itemInSession FROM typed_events WHERE userId IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS new_s
  FROM ev
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, itemInSession NULLS FIRST, level NULLS FIRST)
),
spans AS (
  SELECT user_id, level, MIN(ts) AS f, COUNT(*) AS events, s FROM (
    SELECT *, SUM(new_s) OVER (PARTITION BY user_id ORDER BY ts, itemInSession NULLS FIRST, level NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM marked)
  GROUP BY user_id, level, s
)
SELECT user_id, level, make_timestamp(f * 1000) AS valid_from,
       make_timestamp(lead(f) OVER (PARTITION BY user_id ORDER BY s) * 1000) AS valid_to, events
FROM spans
"""


REPEAT_LISTENS_SQL = _repeat_listens_sql()
NEXT_SONG_TRANSITIONS_SQL = _transitions_sql()
SESSIONIZE_BY_GAP_SQL = _sessionize_sql()
USERS_LEVEL_HISTORY_SQL = _level_history_sql()
