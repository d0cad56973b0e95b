"""Table specifications for the staging tables and the star schema.

Each spec carries the Spark schema in declared column order, the columns that
must never be null, the declared key (documented, not unique by construction)
and, where the table is stored clustered, its sort column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Monetary-style decimals of the staging and star tables: 13 integer digits
# (epoch milliseconds fit) and 5 fractional digits (durations, coordinates).
DECIMAL = T.DecimalType(18, 5)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    key: str
    sort_key: str | None = None
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()

STAGING_EVENTS = TableSpec(
    "staging_events",
    _struct(
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
        ("itemInSession", I), ("lastName", S), ("length", DECIMAL), ("level", S),
        ("location", S), ("method", S), ("page", S), ("registration", DECIMAL),
        ("sessionId", I), ("song", S), ("status", I), ("ts", L),
        ("userAgent", S), ("userId", I),
    ),
    required=("sessionId", "ts"),
    key="sessionId",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _struct(
        ("num_songs", I), ("artist_id", S), ("artist_longitude", DECIMAL),
        ("artist_latitude", DECIMAL), ("artist_location", S), ("artist_name", S),
        ("song_id", S), ("title", S), ("duration", DECIMAL), ("year", I),
    ),
    required=("song_id",),
    key="song_id",
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct(
        ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S),
        ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
        ("user_agent", S),
    ),
    required=("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id"),
    key="songplay_id",
)

USERS = TableSpec(
    "users",
    _struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    required=("user_id",),
    key="user_id",
    sort_key="user_id",
)

SONGS = TableSpec(
    "songs",
    _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", DECIMAL)),
    required=("song_id",),
    key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", DECIMAL), ("longitude", DECIMAL)),
    required=("artist_id",),
    key="artist_id",
    sort_key="artist_id",
)

TIME = TableSpec(
    "time",
    _struct(
        ("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
        ("year", I), ("weekday", I),
    ),
    required=("start_time",),
    key="start_time",
    sort_key="start_time",
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
BY_NAME = {t.name: t for t in ALL_TABLES}

# The eight business columns of the fact, in table order; they define both
# the fact's duplicate removal and the order in which ids are assigned.
SONGPLAY_BUSINESS_COLUMNS = SONGPLAYS.columns[1:]

# Decoded activity-log rows as a schema-driven JSON reader returns them.
LISTEN_EVENTS_SCHEMA = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", T.DoubleType()), ("level", S), ("location", S),
    ("method", S), ("page", S), ("registration", T.DoubleType()), ("sessionId", L),
    ("song", S), ("status", L), ("ts", L), ("userAgent", S), ("userId", S),
    ("log_file", S),
)
LOG_COLUMNS = [f.name for f in LISTEN_EVENTS_SCHEMA.fields if f.name != "log_file"]

REJECT_REASONS = ("malformed", "missing_required", "bad_value")
