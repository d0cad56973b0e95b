"""The star schema: one fact (songplays) and four dimensions built from the
staged activity log and song catalog.

Inputs are either the staging tables written by the JSON loaders or decoded
rows (``listen_events`` / ``song_catalog``) typed here the same way a loader
types a line. All builders are declarative: filters and projections reach the
Parquet scan, duplicate removal is a partial + final hash aggregate, and the
only join (plays to catalog) is left to Spark's planner, which broadcasts the
catalog when its measured size allows and otherwise sort-merges with
adaptive skew splitting (one very popular song is expected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.functions.coerce import convert, narrow_long
from playstar.functions.timefns import calendar_parts, millis_to_second, seconds_to_timestamp
from playstar.operators.constraints import require_not_null
from playstar.operators.keys import assign_dense_ids

PLAY_PAGE = "NextSong"


# --------------------------------------------------------------------------
# Typing decoded rows like staged rows
# --------------------------------------------------------------------------

def type_log_rows(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded activity-log rows typed as staging_events types a log line.

    userId text becomes an int ('' gives null); numeric columns are narrowed
    to the staging types. A row with a value that can't be typed (a userId
    that is not a whole number, a sessionId outside int range, ...) or with a
    null sessionId or ts is left out. ``keep`` names extra input columns
    (such as ``log_file``) to carry along after the staging columns.
    """
    typed, bad = {}, []
    source_types = dict(events.dtypes)
    for f in S.STAGING_EVENTS.schema.fields:
        src = F.col(f.name)
        src_type = source_types.get(f.name)
        if src_type == "string" and f.dataType.simpleString() != "string":
            value, flag = convert(src, f.dataType)
        elif src_type == f.dataType.simpleString():
            value, flag = src, F.lit(False)
        else:
            value, flag = narrow_long(src, f.dataType)
        typed[f.name] = value
        bad.append(flag)
    any_bad = F.lit(False)
    for flag in bad:
        any_bad = any_bad | flag
    ok = ~any_bad & typed["sessionId"].isNotNull() & typed["ts"].isNotNull()
    cols = [typed[n].alias(n) for n in S.STAGING_EVENTS.columns] + [F.col(k) for k in keep]
    return events.where(ok).select(*cols)


def type_catalog_rows(catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded song rows cast to the staging_songs types (decimals rounded half
    up to 5 places, years and counts as int)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in S.STAGING_SONGS.schema.fields]
    return catalog.select(*cols, *[F.col(k) for k in keep])


def plays_of(staged_events: DataFrame) -> DataFrame:
    """Song plays: events whose page is exactly 'NextSong'."""
    return staged_events.where(F.col("page") == F.lit(PLAY_PAGE))


def decoded_plays(listen_events: DataFrame) -> DataFrame:
    """Plays from decoded log rows; the page filter runs before typing so it
    is pushed into the Parquet scan."""
    return type_log_rows(plays_of(listen_events))


# --------------------------------------------------------------------------
# Fact
# --------------------------------------------------------------------------

def match_catalog(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair each play with every catalog row of exactly equal artist name and
    title (case, spaces and Unicode form count; null matches nothing)."""
    p = plays.alias("p")
    c = catalog.alias("c")
    cond = (F.col("p.artist") == F.col("c.artist_name")) & (F.col("p.song") == F.col("c.title"))
    return p.join(c, cond, "inner")


def songplay_rows(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact's eight business columns, one row per distinct matched play
    (repeated deliveries and plays within one second merge)."""
    return songplay_rows_by(plays, catalog)


def songplay_rows_by(plays: DataFrame, catalog: DataFrame, *carry: str, distinct: bool = True) -> DataFrame:
    """``songplay_rows`` with extra play columns ``carry`` (such as a batch
    date) kept in front and taking part in the duplicate removal.
    ``distinct=False`` leaves duplicate removal to the caller (a stream
    removes them with a watermark)."""
    p = plays.where(F.col("artist").isNotNull() & F.col("song").isNotNull()).select(
        *carry,
        millis_to_second("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "artist",
        "song",
    )
    c = catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull()).select(
        "artist_name", "title", "song_id", "artist_id"
    )
    if not plays.isStreaming:
        # The most popular song's plays meet in one task. It must not hold them:
        # a hash join keeps only songs, and duplicates are removed elsewhere.
        c = c.hint("shuffle_hash")
    matched = match_catalog(p, c).select(
        *[f"p.{k}" for k in carry],
        "p.start_time", "p.user_id", "p.level", "c.song_id", "c.artist_id",
        "p.session_id", "p.location", "p.user_agent",
    )
    return matched.repartition(*matched.columns).distinct() if distinct else matched


def build_songplays(plays: DataFrame, catalog: DataFrame, start_id: int = 0) -> DataFrame:
    """songplays: distinct matched plays numbered densely from ``start_id`` in
    ascending order of the eight business columns, nulls first."""
    fact = number_songplays(songplay_rows_by(plays, catalog, distinct=False), start=start_id, distinct=True)
    return require_not_null(fact, S.SONGPLAYS.required, "songplays")


def number_songplays(rows: DataFrame, *before: str, start: int = 0, distinct: bool = False) -> DataFrame:
    """``rows`` with ``songplay_id``, dense from ``start`` in ascending order of
    the columns ``before`` and the eight business columns. ``distinct`` keeps
    one of the rows that are equal in all of these."""
    # Few rows share a time and a user, so these cut even ranges.
    return assign_dense_ids(rows, [*before, *S.SONGPLAY_BUSINESS_COLUMNS], id_col="songplay_id", start=start,
                            ranges_of=len(before) + 2, distinct=distinct)


def first_songplays(plays: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """The fact's first n rows, found without numbering the others."""
    order = [F.col(c).asc_nulls_first() for c in S.SONGPLAY_BUSINESS_COLUMNS]
    first = songplay_rows(plays, catalog).orderBy(*order).limit(n)
    place = F.row_number().over(Window.orderBy(*order)) - 1
    return require_not_null(first.select(place.cast("long").alias("songplay_id"), "*"), S.SONGPLAYS.required,
                            "songplays")


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def build_users(plays: DataFrame, guard: bool = True) -> DataFrame:
    """users: distinct (user_id, first_name, last_name, gender, level) over all
    plays, matched or not. A user whose level changes has several rows."""
    users = plays.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()
    return require_not_null(users, S.USERS.required, "users") if guard else users


def build_songs(catalog: DataFrame, guard: bool = True) -> DataFrame:
    """songs: distinct song records of the catalog."""
    songs = catalog.select(
        "song_id",
        "title",
        "artist_id",
        F.col("year").cast("int").alias("year"),
        F.col("duration").cast(S.DECIMAL).alias("duration"),
    ).distinct()
    return require_not_null(songs, S.SONGS.required, "songs") if guard else songs


def build_artists(catalog: DataFrame, guard: bool = True) -> DataFrame:
    """artists: distinct artist records, latitude before longitude."""
    artists = catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast(S.DECIMAL).alias("latitude"),
        F.col("artist_longitude").cast(S.DECIMAL).alias("longitude"),
    ).distinct()
    return require_not_null(artists, S.ARTISTS.required, "artists") if guard else artists


def build_time(plays: DataFrame, ts_unit: str = "millis", weekday: str = "day", guard: bool = True) -> DataFrame:
    """time: one row per distinct whole-second play time with its calendar
    parts. Duplicates are removed on the timestamp alone before the parts
    are derived, so the aggregate carries one column instead of seven.

    ``ts_unit='seconds'`` and ``weekday='week'`` reproduce the original
    statement, which read ts as seconds and stored the week as weekday.
    """
    if ts_unit == "seconds":
        start = seconds_to_timestamp("ts")
    elif ts_unit == "millis":
        start = millis_to_second("ts")
    else:
        raise ValueError(f"ts_unit must be 'millis' or 'seconds', not {ts_unit!r}")
    times = plays.select(start.alias("start_time")).distinct()
    time = times.select("start_time", *calendar_parts("start_time", weekday=weekday))
    return require_not_null(time, S.TIME.required, "time") if guard else time


def build_star(plays: DataFrame, catalog: DataFrame, guard: bool = True) -> dict[str, DataFrame]:
    """All five star tables from plays and catalog, keyed by table name."""
    fact = build_songplays(plays, catalog) if guard else number_songplays(
        songplay_rows_by(plays, catalog, distinct=False), distinct=True
    )
    return {
        "songplays": fact,
        "users": build_users(plays, guard),
        "songs": build_songs(catalog, guard),
        "artists": build_artists(catalog, guard),
        "time": build_time(plays, guard=guard),
    }


# --------------------------------------------------------------------------
# Check statements (DuckDB dialect) stating what the builders return,
# used by the tests as independent oracles over the decoded input tables.
# --------------------------------------------------------------------------

# Decoded log rows typed like staged lines; untypable rows left out.
TYPED_EVENTS_SQL = """
typed_events AS (
  SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
         CAST(length AS DECIMAL(18,5)) AS length, level, location, method, page,
         CAST(registration AS DECIMAL(18,5)) AS registration, CAST(sessionId AS INTEGER) AS sessionId,
         song, CAST(status AS INTEGER) AS status, ts, userAgent,
         CAST(NULLIF(userId, '') AS INTEGER) AS userId, log_file
  FROM listen_events
  WHERE (userId = '' OR (regexp_full_match(userId, '-?[0-9]+')
                         AND TRY_CAST(userId AS BIGINT) BETWEEN -2147483648 AND 2147483647))
    AND sessionId BETWEEN -2147483648 AND 2147483647 AND ts IS NOT NULL
    AND (itemInSession IS NULL OR itemInSession BETWEEN -2147483648 AND 2147483647)
    AND (status IS NULL OR status BETWEEN -2147483648 AND 2147483647)
),
typed_plays AS (SELECT * FROM typed_events WHERE page = 'NextSong')
"""

SONGPLAY_ROWS_SQL = """
songplay_rows AS (
  SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level,
         c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM typed_plays p JOIN song_catalog c ON p.artist = c.artist_name AND p.song = c.title
)
"""

SONGPLAYS_SQL = f"""
WITH {TYPED_EVENTS_SQL}, {SONGPLAY_ROWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
FROM songplay_rows
"""

USERS_SQL = f"""
WITH {TYPED_EVENTS_SQL}
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM typed_plays
"""

SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(duration AS DECIMAL(18,5)) AS duration
FROM song_catalog
"""

ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(18,5)) AS latitude, CAST(artist_longitude AS DECIMAL(18,5)) AS longitude
FROM song_catalog
"""

TIME_SQL = f"""
WITH {TYPED_EVENTS_SQL},
times AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM typed_plays)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM times
"""

MATCH_PLAYS_TO_CATALOG_SQL = """
SELECT p.ts, p.userId, p.sessionId, p.itemInSession, p.log_file, c.song_id, c.artist_id, c.song_file
FROM listen_events p JOIN song_catalog c ON p.artist = c.artist_name AND p.song = c.title
WHERE p.page = 'NextSong'
"""

SONGPLAYS_ENRICHED_SQL = f"""
WITH {TYPED_EVENTS_SQL}, {SONGPLAY_ROWS_SQL},
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
           song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
           user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
  FROM songplay_rows
),
users AS (SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
          FROM typed_plays),
songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
                 CAST(duration AS DECIMAL(18,5)) AS duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                   CAST(artist_latitude AS DECIMAL(18,5)) AS latitude,
                   CAST(artist_longitude AS DECIMAL(18,5)) AS longitude FROM song_catalog),
times AS (SELECT DISTINCT start_time FROM songplay_rows
          UNION SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) FROM typed_plays)
SELECT f.*, u.first_name, u.last_name, u.gender, s.title, s.year, s.duration,
       a.name AS artist_name, a.location AS artist_location, a.latitude, a.longitude,
       CAST(hour(t.start_time) AS INTEGER) AS hour, CAST(day(t.start_time) AS INTEGER) AS day,
       CAST(weekofyear(t.start_time) AS INTEGER) AS week, CAST(month(t.start_time) AS INTEGER) AS month,
       CAST(dayofweek(t.start_time) AS INTEGER) AS weekday
FROM fact f
LEFT JOIN users u ON u.user_id = f.user_id AND u.level = f.level
LEFT JOIN songs s ON s.song_id = f.song_id
LEFT JOIN artists a ON a.artist_id = f.artist_id
LEFT JOIN times t ON t.start_time = f.start_time
"""
