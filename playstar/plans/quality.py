"""Data-quality reports over the staging and star tables: NOT NULL
violations, repeated declared keys, and per-file load audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.functions.timefns import date_from_file_name
from playstar.operators.constraints import repeated_keys, table_audit
from playstar.plans import star
from playstar.sources import json_records as J


def audited_tables(listen_events: DataFrame, song_catalog: DataFrame) -> dict[str, DataFrame]:
    """The seven tables as the job would store them, built from decoded rows
    without the failing null checks, so violations can be counted."""
    staged_events = star.type_log_rows(listen_events)
    staged_songs = star.type_catalog_rows(song_catalog)
    built = star.build_star(star.plays_of(staged_events), staged_songs, guard=False)
    return {"staging_events": staged_events, "staging_songs": staged_songs, **built}


def verify_load(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows with a null in a required column, and declared
    key values found in more than one row."""
    parts = [table_audit(df, name, S.BY_NAME[name].required, S.BY_NAME[name].key) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _key_text(df: DataFrame, key: str):
    dtype = dict(df.dtypes)[key]
    if dtype.startswith("timestamp"):
        return F.date_format(F.col(key), "yyyy-MM-dd HH:mm:ss")
    return F.col(key).cast("string")


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null declared-key value that occurs in two or more rows."""
    parts = []
    for name, df in tables.items():
        key = S.BY_NAME[name].key
        keyed = df.where(F.col(key).isNotNull()).select(_key_text(df, key).alias("key_value"))
        parts.append(repeated_keys(keyed, "key_value").select(
            F.lit(name).alias("table_name"), "key_value", F.col("occurrences").cast("long")
        ))
    return reduce(DataFrame.unionByName, parts)


def null_constraint_report(raw_lines: DataFrame, json_paths: DataFrame, song_files: DataFrame) -> DataFrame:
    """For each required staging column, the parsed log lines / song files
    (one JSON object) lacking a value, out of all parsed ones."""
    events_map = J.json_path_mapping(json_paths)
    songs_map = J.FieldMapping.by_name(S.STAGING_SONGS)
    events = J.null_required_counts(J.parse_for_null_report(raw_lines, "line", events_map), events_map,
                                    "staging_events")
    songs = J.null_required_counts(J.parse_for_null_report(song_files, "body", songs_map), songs_map,
                                   "staging_songs")
    return events.unionByName(songs)


def load_audit_by_file(parsed_lines: DataFrame) -> DataFrame:
    """Per source file: lines, and how many the load accepts, rejects and
    skips, with the ts range of the accepted ones."""
    loaded = F.col(J.STATUS) == J.LOADED
    return parsed_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(F.col(J.STATUS) == J.REJECTED).alias("rejected"),
        F.count_if(F.col(J.STATUS) == J.SKIPPED).alias("skipped"),
        F.min(F.when(loaded, F.col("ts"))).alias("first_ts"),
        F.max(F.when(loaded, F.col("ts"))).alias("last_ts"),
    ).select(
        "source_file",
        *[F.col(c).cast("long") for c in ("lines", "loaded", "rejected", "skipped", "first_ts", "last_ts")],
    )


def quarantine_reason_counts(parsed_lines: DataFrame, parsed_songs: DataFrame) -> DataFrame:
    """Rejected log lines and song files per staging table, source file date
    and reason: where and why the load is losing input. Song files carry no
    date (their folders are named by track id), so their date is null."""
    # Lines are counted, not filtered: a filter would parse each of them several times.
    rejected = (F.col(J.STATUS) == J.REJECTED).alias("is_rejected")
    events = parsed_lines.select(
        F.lit("staging_events").alias("table_name"),
        date_from_file_name("source_file").alias("file_date"),
        F.col(J.REASON).alias("reason"),
        rejected,
    )
    songs = parsed_songs.select(
        F.lit("staging_songs").alias("table_name"),
        F.lit(None).cast("date").alias("file_date"),
        F.col(J.REASON).alias("reason"),
        rejected,
    )
    return events.unionByName(songs).groupBy("table_name", "file_date", "reason").agg(
        F.count_if("is_rejected").cast("long").alias("rejected")
    ).where("rejected > 0")


# Check statement (DuckDB dialect, its own JSON functions) over the raw
# tables, with the required keys of the log's path mapping spelled out.
NULL_CONSTRAINT_REPORT_SQL = r"""
WITH ev AS (SELECT line FROM raw_log_lines
            WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT' AND regexp_matches(line, '\}\s*$')),
so AS (SELECT body FROM song_files
       WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND regexp_matches(body, '\}\s*$'))
SELECT 'staging_events' AS table_name, 'sessionId' AS column_name,
       COUNT(*) FILTER (WHERE coalesce(json_type(json_extract(line, '$."sessionId"')), 'NULL') = 'NULL') AS null_rows,
       COUNT(*) AS total_rows FROM ev
UNION ALL
SELECT 'staging_events', 'ts',
       COUNT(*) FILTER (WHERE coalesce(json_type(json_extract(line, '$."ts"')), 'NULL') = 'NULL'), COUNT(*) FROM ev
UNION ALL
SELECT 'staging_songs', 'song_id',
       COUNT(*) FILTER (WHERE coalesce(json_type(json_extract(body, '$."song_id"')), 'NULL') = 'NULL'), COUNT(*) FROM so
"""


def _verify_load_sql() -> str:
    from playstar.plans.star import SONGPLAY_ROWS_SQL, TYPED_EVENTS_SQL

    def audit(name: str, source: str, required: list[str], key: str) -> str:
        nulls = " OR ".join(f"{c} IS NULL" for c in required)
        return (
            f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {source}) AS row_count, "
            f"(SELECT COUNT(*) FROM {source} WHERE {nulls}) AS null_violations, "
            f"(SELECT COUNT(*) FROM (SELECT {key} FROM {source} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING COUNT(*) > 1)) AS duplicate_keys"
        )

    parts = [audit(spec.name, f"t_{spec.name}", list(spec.required), spec.key) for spec in S.ALL_TABLES]
    return f"""
WITH {TYPED_EVENTS_SQL}, {SONGPLAY_ROWS_SQL},
t_staging_events AS (SELECT * FROM typed_events),
t_staging_songs AS (SELECT * FROM song_catalog),
t_songplays AS (
  SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
           song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
           user_agent NULLS FIRST) - 1 AS songplay_id, *
  FROM songplay_rows),
t_users AS (SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM typed_plays),
t_songs AS (SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
                   CAST(duration AS DECIMAL(18,5)) AS duration FROM song_catalog),
t_artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, CAST(artist_latitude AS DECIMAL(18,5)),
                     CAST(artist_longitude AS DECIMAL(18,5)) FROM song_catalog),
t_time AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM typed_plays)
{" UNION ALL ".join(parts)}
"""


VERIFY_LOAD_SQL = _verify_load_sql()
