"""User-activity reports over the distinct events of the log (see
``plans.events``): daily activity, sessions, users, pages, errors, level
changes, churn, retention and engagement counts.

Each report is one or two aggregations; per-user state (latest level, churn
time) is found with ``max_by``/``min`` aggregates rather than sorting a
user's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.functions.timefns import utc_date_of_millis
from playstar.plans.events import is_play, with_user
from playstar.session import cut_lineage

DAY_MS = 86_400_000


def _long(*names: str) -> list:
    return [F.col(n).cast("long") for n in names]


def daily_active_users(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
    ).select("event_date", *_long("active_users", "events", "plays", "paid_users"))


def session_summary(events: DataFrame) -> DataFrame:
    return events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max("user_id").alias("user_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("songs"),
        F.coalesce(F.sum(F.when(is_play(), F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.count_distinct("level").cast("int").alias("levels"),
    ).select("session_id", "user_id", *_long("start_ts", "end_ts", "events", "songs"),
             F.col("listen_seconds").cast("double"), "levels")


def user_listening_summary(events: DataFrame) -> DataFrame:
    play = is_play()
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(play).alias("plays"),
        F.count_distinct(F.when(play, F.col("artist")), F.when(play, F.col("song"))).alias("distinct_songs"),
        F.count_distinct("sessionId").alias("sessions"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        # latest event's level; at equal ts 'paid' wins, then the greater text
        F.max_by("level", F.struct("ts", F.col("level") == "paid", "level")).alias("last_level"),
    ).select("user_id", *_long("plays", "distinct_songs", "sessions"), F.col("listen_seconds").cast("double"),
             *_long("first_ts", "last_ts"), "last_level")


def page_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "page").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
    ).select("event_date", "page", *_long("events", "users"))


def error_rate_by_day(events: DataFrame) -> DataFrame:
    agg = events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == 404).alias("errors"),
    )
    return agg.select("event_date", *_long("events", "errors"),
                      (F.col("errors") / F.col("events")).cast("double").alias("error_rate"))


def session_funnel_daily(listen_events: DataFrame) -> DataFrame:
    """Per day on which sessions began, how many came to Home, then played a
    song, then liked one after that. Only each session's earliest event of a
    step matters, so every step is an aggregate and repeated rows count once."""
    place = F.struct("ts", "itemInSession")
    steps = listen_events.select("sessionId", "page", "ts", place.alias("place"))
    sessions = steps.groupBy("sessionId").agg(
        F.min("ts").alias("first_ts"), F.min(F.when(F.col("page") == "Home", F.col("place"))).alias("home")
    )
    after_home = steps.where(is_play()).join(sessions.where("home is not null"), "sessionId")
    played = after_home.where("place > home").groupBy("sessionId").agg(F.min("place").alias("play"))
    liked = (
        steps.where("page = 'Thumbs Up'").join(played, "sessionId").where("place > play")
        .select("sessionId", F.lit(True).alias("liked")).distinct()
    )
    daily = (
        sessions.join(played, "sessionId", "left").join(liked, "sessionId", "left")
        .groupBy(utc_date_of_millis("first_ts").alias("event_date"))
        .agg(
            F.count("*").alias("sessions"), F.count("home").alias("home_sessions"),
            F.count("play").alias("play_sessions"), F.count("liked").alias("liked_sessions"),
        )
    )
    return daily.withColumn("funnel_share", F.col("liked_sessions") / F.col("sessions"))


def level_changes(events: DataFrame) -> DataFrame:
    direction = F.when(F.col("page") == "Submit Upgrade", "upgrade").when(
        F.col("page") == "Submit Downgrade", "downgrade"
    )
    # The pages by name, so that the filter reaches the scan.
    changes = events.where(F.col("page").isin("Submit Upgrade", "Submit Downgrade") & F.col("user_id").isNotNull())
    return changes.select(
        "user_id", F.col("ts").alias("change_ts"), direction.alias("direction"), F.col("level").alias("level_before")
    )


def churned_users(listen_events: DataFrame) -> DataFrame:
    """Users with a 'Cancellation Confirmation' event: when, plays before,
    level then and days since registration. The few churned users are found
    first; only their plays are then freed from repeated rows and counted."""
    users = with_user(listen_events).where(F.col("user_id").isNotNull())
    churned = cut_lineage(
        users.where(F.col("page") == "Cancellation Confirmation")
        .groupBy("user_id", "ts").agg(F.max(F.struct("level", "registration")).alias("e"))
        .groupBy("user_id").agg(F.min("ts").alias("churn_ts"), F.min_by("e", "ts").alias("e"))
    )
    plays_before = (
        users.where(is_play()).join(churned.select("user_id", "churn_ts"), "user_id")
        .where(F.col("ts") < F.col("churn_ts"))
        .select("user_id", *S.LOG_COLUMNS).distinct()
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("plays_before"))
    )
    days = (F.col("churn_ts") - F.col("e.registration")).cast("long")
    return churned.join(plays_before, "user_id", "left").select(
        "user_id",
        F.col("churn_ts").cast("long"),
        F.coalesce(F.col("plays_before"), F.lit(0)).cast("long").alias("plays_before"),
        F.col("e.level").alias("level_at_churn"),
        ((days - days % DAY_MS) / DAY_MS).cast("long").alias("days_registered"),
    )


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Users grouped by the (Monday-starting) week of their first event; per
    cohort and later week, the cohort users active that week."""
    weeks = events.where(F.col("user_id").isNotNull()).select(
        "user_id", F.to_date(F.date_trunc("week", F.col("event_date"))).alias("week")
    ).distinct()
    by_user = Window.partitionBy("user_id")
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(by_user))
    counts = with_cohort.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # Every user is active in their own cohort week, so week 0's count is the
    # cohort size; the window runs over the small aggregated table.
    by_cohort = Window.partitionBy("cohort_week")
    return counts.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        F.col("active_users").cast("long"),
        F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(by_cohort)
        .cast("long").alias("cohort_size"),
    )


def listening_time_daily(events: DataFrame) -> DataFrame:
    return events.where(is_play() & F.col("user_id").isNotNull()).groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
    ).select("user_id", "event_date", F.col("plays").cast("long"), F.col("listen_seconds").cast("double"))


FEEDBACK_PAGES = {
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "playlist_adds": "Add to Playlist",
    "friend_adds": "Add Friend",
    "adverts": "Roll Advert",
    "plays": "NextSong",
}


def user_feedback_counts(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.count_if(F.col("page") == page).cast("long").alias(name) for name, page in FEEDBACK_PAGES.items()]
    )


def ads_per_free_user_daily(events: DataFrame) -> DataFrame:
    free = F.col("level") == "free"
    agg = events.groupBy("event_date").agg(
        F.count_if((F.col("page") == "Roll Advert") & free).alias("adverts"),
        F.count_distinct(F.when(free, F.col("user_id"))).alias("free_users"),
    )
    return agg.select(
        "event_date", *_long("adverts", "free_users"),
        F.when(F.col("free_users") > 0, F.col("adverts") / F.col("free_users")).cast("double")
        .alias("adverts_per_free_user"),
    )


# --------------------------------------------------------------------------
# Check statements (DuckDB dialect) over the decoded input tables.
# --------------------------------------------------------------------------

def _over_events(select: str) -> str:
    from playstar.plans.events import USER_EVENTS_SQL

    return f"WITH {USER_EVENTS_SQL} {select}"


DAILY_ACTIVE_USERS_SQL = _over_events("""
SELECT event_date, COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_users
FROM user_events GROUP BY 1
""")

SESSION_SUMMARY_SQL = _over_events("""
SELECT sessionId AS session_id, MAX(user_id) AS user_id, MIN(ts) AS start_ts, MAX(ts) AS end_ts,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS songs,
       COALESCE(SUM(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
       CAST(COUNT(DISTINCT level) AS INTEGER) AS levels
FROM user_events GROUP BY 1
""")

USER_LISTENING_SUMMARY_SQL = _over_events("""
SELECT user_id, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT {'a': artist, 's': song})
         FILTER (WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS distinct_songs,
       COUNT(DISTINCT sessionId) AS sessions,
       COALESCE(SUM(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       arg_max(level, {'t': ts, 'p': CASE WHEN level = 'paid' THEN 1 ELSE 0 END, 'l': level}) AS last_level
FROM user_events WHERE user_id IS NOT NULL GROUP BY 1
""")

PAGE_EVENT_COUNTS_SQL = _over_events("""
SELECT event_date, page, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users FROM user_events GROUP BY 1, 2
""")

ERROR_RATE_BY_DAY_SQL = _over_events("""
SELECT event_date, COUNT(*) AS events, COUNT(*) FILTER (WHERE status = 404) AS errors,
       (COUNT(*) FILTER (WHERE status = 404)) / COUNT(*) AS error_rate
FROM user_events GROUP BY 1
""")

LEVEL_CHANGES_SQL = _over_events("""
SELECT user_id, ts AS change_ts,
       CASE page WHEN 'Submit Upgrade' THEN 'upgrade' ELSE 'downgrade' END AS direction, level AS level_before
FROM user_events WHERE page IN ('Submit Upgrade', 'Submit Downgrade') AND user_id IS NOT NULL
""")

CHURNED_USERS_SQL = _over_events("""
, conf AS (SELECT * FROM user_events WHERE user_id IS NOT NULL AND page = 'Cancellation Confirmation'),
churn AS (SELECT user_id, MIN(ts) AS churn_ts FROM conf GROUP BY 1),
pick AS (
  SELECT c.user_id, c.churn_ts, MAX(f.level) AS level,
         MAX(f.registration) FILTER (WHERE f.level = (SELECT MAX(g.level) FROM conf g
                                                     WHERE g.user_id = c.user_id AND g.ts = c.churn_ts)) AS reg
  FROM churn c JOIN conf f ON f.user_id = c.user_id AND f.ts = c.churn_ts GROUP BY 1, 2
)
SELECT p.user_id, p.churn_ts,
       (SELECT COUNT(*) FROM user_events e WHERE e.user_id = p.user_id AND e.page = 'NextSong'
          AND e.ts < p.churn_ts) AS plays_before,
       p.level AS level_at_churn,
       CAST(trunc((p.churn_ts - p.reg) / 86400000) AS BIGINT) AS days_registered
FROM pick p
""")

WEEKLY_RETENTION_COHORTS_SQL = _over_events("""
, w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
        FROM user_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY 1),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS weeks_after,
       COUNT(*) AS active_users, ANY_VALUE(s.cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2
""")

LISTENING_TIME_DAILY_SQL = _over_events("""
SELECT user_id, event_date, COUNT(*) AS plays, COALESCE(SUM(length), 0.0) AS listen_seconds
FROM user_events WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY 1, 2
""")

USER_FEEDBACK_COUNTS_SQL = _over_events("""
SELECT user_id,
       COUNT(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       COUNT(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       COUNT(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds,
       COUNT(*) FILTER (WHERE page = 'Add Friend') AS friend_adds,
       COUNT(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM user_events WHERE user_id IS NOT NULL GROUP BY 1
""")

ADS_PER_FREE_USER_DAILY_SQL = _over_events("""
SELECT event_date, COUNT(*) FILTER (WHERE page = 'Roll Advert' AND level = 'free') AS adverts,
       COUNT(DISTINCT CASE WHEN level = 'free' THEN user_id END) AS free_users,
       CASE WHEN COUNT(DISTINCT CASE WHEN level = 'free' THEN user_id END) > 0
            THEN (COUNT(*) FILTER (WHERE page = 'Roll Advert' AND level = 'free'))
                 / COUNT(DISTINCT CASE WHEN level = 'free' THEN user_id END) END AS adverts_per_free_user
FROM user_events GROUP BY 1
""")

SESSION_FUNNEL_DAILY_SQL = """
WITH e AS (SELECT DISTINCT sessionId AS s, page, ts, itemInSession AS i FROM listen_events),
plays AS (SELECT DISTINCT p.s, p.ts, p.i FROM e p JOIN e h ON p.s = h.s AND (p.ts, p.i) > (h.ts, h.i)
          WHERE p.page = 'NextSong' AND h.page = 'Home'),
likes AS (SELECT DISTINCT l.s FROM e l JOIN plays p ON l.s = p.s AND (l.ts, l.i) > (p.ts, p.i)
          WHERE l.page = 'Thumbs Up'),
per AS (SELECT s, CAST(make_timestamp(MIN(ts) * 1000) AS DATE) AS event_date, bool_or(page = 'Home') AS home
        FROM e GROUP BY s)
SELECT event_date, COUNT(*), COUNT(*) FILTER (home), COUNT(*) FILTER (s IN (SELECT s FROM plays)),
       COUNT(*) FILTER (s IN (SELECT s FROM likes)), COUNT(*) FILTER (s IN (SELECT s FROM likes)) / COUNT(*)
FROM per GROUP BY event_date
"""
