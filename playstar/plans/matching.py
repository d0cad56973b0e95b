"""Diagnostics of how plays match the catalog.

The player sends artist and title as text; the fact keeps only plays whose
text equals a catalog row exactly. These reports show what is lost
(unmatched), what is multiplied (ambiguous catalog pairs), the daily match
rate, and what a normalised comparison would recover.

Plays are first reduced to counts per distinct (artist, song) text (a
map-side partial aggregate), so the join with the catalog handles one row per
distinct text, not one per play, and a very popular song costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.text import normalize_key
from playstar.functions.timefns import millis_to_second, utc_date_of_millis
from playstar.plans.events import is_play


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct non-null (artist_name, title) pairs of the catalog."""
    return catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull()).select(
        "artist_name", "title"
    ).distinct()


def _exact(left: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    k = keys.alias("k")
    cond = (left["artist"] == F.col("k.artist_name")) & (left["song"] == F.col("k.title"))
    return left.join(k, cond, how)


def unmatched_plays(listen_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct (artist, song) text of plays that match no catalog row:
    play rows, distinct users, first and last ts."""
    per_user = (
        listen_events.where(is_play())
        .groupBy("artist", "song", "userId")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    )
    unmatched = _exact(per_user, catalog_keys(catalog), "left_anti")
    return unmatched.groupBy("artist", "song").agg(
        F.sum("n").cast("long").alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).cast("long").alias("users"),
        F.min("lo").cast("long").alias("first_ts"),
        F.max("hi").cast("long").alias("last_ts"),
    )


def ambiguous_catalog_matches(listen_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog (artist_name, title) pairs naming two or more song ids, with
    the play rows each would multiply."""
    ambiguous = (
        catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
        .groupBy("artist_name", "title")
        .agg(F.count_distinct("song_id").alias("song_ids"), F.count(F.lit(1)).alias("catalog_rows"))
        .where(F.col("song_ids") >= 2)
    )
    plays = listen_events.where(is_play()).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    p = plays.alias("p")
    a = ambiguous.alias("a")
    joined = a.join(p, (F.col("a.artist_name") == F.col("p.artist")) & (F.col("a.title") == F.col("p.song")), "left")
    return joined.select(
        "a.artist_name", "a.title", F.col("a.song_ids").cast("long"), F.col("a.catalog_rows").cast("long"),
        F.coalesce(F.col("p.plays"), F.lit(0)).cast("long").alias("plays"),
    )


def catalog_match_rate_daily(unique_plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: distinct plays, those matching a catalog row exactly,
    and their share."""
    per_text = unique_plays.groupBy(utc_date_of_millis("ts").alias("play_date"), "artist", "song").agg(
        F.count(F.lit(1)).alias("n")
    )
    keys = catalog_keys(catalog).withColumn("hit", F.lit(True))
    flagged = _exact(per_text, keys, "left")
    agg = flagged.groupBy("play_date").agg(
        F.sum("n").alias("plays"),
        F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).alias("matched"),
    )
    return agg.select(
        "play_date", F.col("plays").cast("long"), F.col("matched").cast("long"),
        (F.col("matched") / F.col("plays")).cast("double").alias("match_rate"),
    )


def normalized_catalog_match(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact's rows (without ids) when artist and title are compared after
    normalisation (NFC, case folding, white space collapsed), flagged
    ``exact_match`` when exact comparison also yields the row.

    Normalisation runs only on distinct texts: the distinct play texts and
    the catalog's distinct (name, title, song, artist) rows are normalised
    and joined into a small text-to-song mapping, and plays join that mapping
    on their raw text - one shuffle of the plays, as for the exact fact."""
    p = plays.where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    texts = p.select("artist", "song").distinct().select(
        "artist", "song", normalize_key("artist").alias("na"), normalize_key("song").alias("ns")
    )
    cat = catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull()).select(
        "artist_name", "title", "song_id", "artist_id"
    ).distinct().select(
        "*", normalize_key("artist_name").alias("ca"), normalize_key("title").alias("ct")
    )
    t = texts.alias("t")
    c = cat.alias("c")
    mapping = t.join(c, (F.col("t.na") == F.col("c.ca")) & (F.col("t.ns") == F.col("c.ct"))).select(
        F.col("t.artist").alias("m_artist"), F.col("t.song").alias("m_song"), "c.song_id", "c.artist_id",
        ((F.col("t.artist") == F.col("c.artist_name")) & (F.col("t.song") == F.col("c.title"))).alias("exact"),
    )
    rows = p.select(
        millis_to_second("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        "artist", "song",
    )
    m = mapping.alias("m")
    joined = rows.join(m, (rows["artist"] == F.col("m.m_artist")) & (rows["song"] == F.col("m.m_song")))
    keys = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    return joined.groupBy(*keys).agg(F.max("exact").alias("exact_match"))


# --------------------------------------------------------------------------
# Check statements (DuckDB dialect) over the decoded input tables.
# --------------------------------------------------------------------------

_CATALOG_KEYS_SQL = """keys AS (
  SELECT DISTINCT artist_name, title FROM song_catalog WHERE artist_name IS NOT NULL AND title IS NOT NULL
)"""

UNMATCHED_PLAYS_SQL = f"""
WITH {_CATALOG_KEYS_SQL}
SELECT p.artist, p.song, COUNT(*) AS plays, COUNT(DISTINCT NULLIF(p.userId, '')) AS users,
       MIN(p.ts) AS first_ts, MAX(p.ts) AS last_ts
FROM listen_events p LEFT JOIN keys k ON k.artist_name = p.artist AND k.title = p.song
WHERE p.page = 'NextSong' AND k.artist_name IS NULL
GROUP BY 1, 2
"""

AMBIGUOUS_CATALOG_MATCHES_SQL = """
WITH amb AS (
  SELECT artist_name, title, COUNT(DISTINCT song_id) AS song_ids, COUNT(*) AS catalog_rows
  FROM song_catalog WHERE artist_name IS NOT NULL AND title IS NOT NULL
  GROUP BY 1, 2 HAVING COUNT(DISTINCT song_id) >= 2
),
plays AS (SELECT artist, song, COUNT(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT a.artist_name, a.title, a.song_ids, a.catalog_rows, COALESCE(p.plays, 0) AS plays
FROM amb a LEFT JOIN plays p ON p.artist = a.artist_name AND p.song = a.title
"""


def _match_rate_sql() -> str:
    from playstar.schemas import LOG_COLUMNS

    cols = ", ".join(LOG_COLUMNS)
    return f"""
WITH {_CATALOG_KEYS_SQL},
plays AS (SELECT DISTINCT {cols} FROM listen_events WHERE page = 'NextSong')
SELECT CAST(make_timestamp(p.ts * 1000) AS DATE) AS play_date, COUNT(*) AS plays,
       COUNT(k.artist_name) AS matched, COUNT(k.artist_name) / COUNT(*) AS match_rate
FROM plays p LEFT JOIN keys k ON k.artist_name = p.artist AND k.title = p.song
GROUP BY 1
"""


CATALOG_MATCH_RATE_DAILY_SQL = _match_rate_sql()
