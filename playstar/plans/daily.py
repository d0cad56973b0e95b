"""The load job run day by day against stored tables.

Each day's log lines are appended to the staged events, and the star tables
get the rows that are new with that day. All tables are partitioned by the
day that loaded them, and one record, ``loaded_days``, says which days are
complete: readers see a day in all tables or in none. A run that stopped
part-way has no record; its partitions are dropped when the day is run again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.functions.timefns import date_from_file_name, millis_to_second
from playstar.operators.constraints import require_not_null
from playstar.plans import etl, star
from playstar.session import cut_lineage
from playstar.sources import json_records as J
from playstar.sources.store import TableStore

UNDATED = dt.date(1970, 1, 1)  # the day of files whose name has no date
_QUARANTINES = {
    S.STAGING_EVENTS.name: (etl.EVENTS_QUARANTINE, *etl.LINE_COLUMNS),
    S.STAGING_SONGS.name: (etl.SONGS_QUARANTINE, *etl.FILE_COLUMNS),
}


def _by_day(name: str) -> str:
    return f"{name}__days"


def prepare(store: TableStore) -> None:
    """Create what is missing of the tables, all partitioned by day. Tables
    that another kind of load filled are not touched: reset them first."""
    for name in etl.ALL_NAMES:
        if store.exists(name) and _by_day(name) not in store.stored(name):
            if not store.read(name).isEmpty():
                raise ValueError(f"{name} holds rows that were not loaded day by day; reset the tables first")
            store.drop_tables([name])
    record = store.qualified(f"{etl.LOADED_DAYS}__all")
    store.spark.sql(f"CREATE TABLE IF NOT EXISTS {record} (run_date DATE, table_name STRING, rows_added BIGINT) USING parquet")
    store.publish(etl.LOADED_DAYS, f"{etl.LOADED_DAYS}__all")
    complete = f"run_date IN (SELECT run_date FROM {record})"
    for spec in S.ALL_TABLES:
        columns = spec.ddl()
        if spec.name in _QUARANTINES:
            _, place, text = _QUARANTINES[spec.name]
            kinds = {"line_no": "BIGINT"}
            columns += "".join(f", `{c}` {kinds.get(c, 'STRING')}" for c in (*place, text, "reason", "load_status"))
        store.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {store.qualified(_by_day(spec.name))} ({columns}, run_date DATE) "
            "USING parquet PARTITIONED BY (run_date)"
        )
        if spec.name in _QUARANTINES:
            etl.show_loaded_and_rejected(store, _by_day(spec.name), spec, *_QUARANTINES[spec.name], where=complete)
        else:
            store.publish(spec.name, _by_day(spec.name), spec.columns, complete)


def loaded_days(store: TableStore) -> set[dt.date]:
    return {r.run_date for r in store.read(etl.LOADED_DAYS).select("run_date").distinct().collect()}


def parsed_days(log_lines: DataFrame, json_paths: DataFrame) -> DataFrame:
    """Log lines with a ``run_date``, parsed and written with a folder per day."""
    parsed = J.parse_log_lines(log_lines, J.json_path_mapping(json_paths))
    return cut_lineage(etl.parsed_rows(parsed, S.STAGING_EVENTS, *etl.LINE_COLUMNS, "run_date"), "run_date")


def not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct ``rows`` that are not among ``stored``, nulls being equal.

    Equal rows meet in a group. A join would pass the stored rows of every day
    through the driver, to broadcast them, as long as they are few."""
    both = rows.withColumn("_new", F.lit(True)).unionByName(stored.withColumn("_new", F.lit(False)))
    return both.repartition(*rows.columns).groupBy(*rows.columns).agg(F.min("_new").alias("_new")).where("_new").drop("_new")


def load_day(store: TableStore, day: dt.date, parsed: DataFrame, song_files: DataFrame | None = None) -> None:
    """Load one day of the ``parsed_days``, and song files if any came, into
    prepared tables. A day that is complete is left as it is."""
    done = loaded_days(store)
    if day in done:
        return
    for name in etl.ALL_NAMES:
        store.spark.sql(f"ALTER TABLE {store.qualified(_by_day(name))} DROP IF EXISTS PARTITION (run_date = DATE'{day}')")

    def add(name: str, rows: DataFrame) -> None:
        rows.withColumn("run_date", F.lit(day)).write.insertInto(store.qualified(_by_day(name)))

    def added(name: str) -> DataFrame:
        rows = store.read(_by_day(name)).where(F.col("run_date") == F.lit(day))
        return rows.where(F.col("load_status") == J.LOADED) if name in _QUARANTINES else rows

    def stored(name: str) -> DataFrame:
        # The complete days by name, so that Spark opens their partitions only.
        rows = store.read(_by_day(name)).where(F.col("run_date").isin(sorted(done)))
        rows = rows.where(F.col("load_status") == J.LOADED) if name in _QUARANTINES else rows
        return rows.select(*S.BY_NAME[name].columns)

    add(S.STAGING_EVENTS.name, parsed.where(F.col("run_date") == F.lit(day)).drop("run_date"))
    if song_files is not None:
        files = J.parse_song_files(song_files)
        add(S.STAGING_SONGS.name, etl.parsed_rows(files, S.STAGING_SONGS, *etl.FILE_COLUMNS))

    new_songs = added(S.STAGING_SONGS.name).select(S.STAGING_SONGS.columns)
    catalog = stored(S.STAGING_SONGS.name).unionByName(new_songs)
    plays = star.plays_of(added(S.STAGING_EVENTS.name).select(S.STAGING_EVENTS.columns))
    first, last = plays.agg(F.min("ts"), F.max("ts")).first()

    def of_these_times(name: str) -> DataFrame:
        # A day's file holds events of a few days: only stored rows of that time can equal its rows.
        return stored(name).where(
            F.col("start_time").between(millis_to_second(F.lit(first)), millis_to_second(F.lit(last)))
        )

    greatest = stored("songplays").agg(F.max("songplay_id")).first()[0]
    business = S.SONGPLAY_BUSINESS_COLUMNS

    def fact() -> DataFrame:
        rows = not_stored(star.songplay_rows_by(plays, catalog, distinct=False), of_these_times("songplays").select(business))
        rows = star.number_songplays(rows, start=0 if greatest is None else greatest + 1)
        return require_not_null(rows, S.SONGPLAYS.required, "songplays")

    new = {
        "songplays": fact,
        "users": lambda: not_stored(star.build_users(plays), stored("users")),
        "time": lambda: not_stored(star.build_time(plays), of_these_times("time")),
    }
    if song_files is not None:
        new["songs"] = lambda: not_stored(star.build_songs(new_songs), stored("songs"))
        new["artists"] = lambda: not_stored(star.build_artists(new_songs), stored("artists"))
    with ThreadPoolExecutor(max_workers=len(new)) as pool:
        writes = [pool.submit(lambda name=name, rows=rows: add(name, rows())) for name, rows in new.items()]
    for write in writes:
        write.result()

    counts = [added(n).agg(F.count(F.lit(1)).alias("rows_added")).select(F.lit(n).alias("table_name"), "rows_added")
              for n in etl.ALL_NAMES]
    record = reduce(DataFrame.unionByName, counts).select(F.lit(day).alias("run_date"), "table_name", "rows_added")
    # Seven rows in one file: the day becomes visible in all tables at once.
    record.coalesce(1).write.insertInto(store.qualified(f"{etl.LOADED_DAYS}__all"))


def run_etl_daily(store: TableStore, raw_lines: DataFrame, json_paths: DataFrame, song_files: DataFrame) -> DataFrame:
    """Load every date of ``raw_lines`` (in the file name) that is not loaded
    yet, in date order; the first run also loads the song files. Returns all
    runs so far: run_date, table_name, rows_added.

    Running it again, or after a stop, loads only what is missing."""
    prepare(store)
    dated = raw_lines.withColumn("run_date", F.coalesce(date_from_file_name("source_file"), F.lit(UNDATED)))
    done = loaded_days(store)
    # One row per calendar day: bounded by the calendar, not the data.
    pending = sorted({r[0] for r in dated.select("run_date").distinct().collect()} - done)
    if pending:
        parsed = parsed_days(dated.where(F.col("run_date").isin(pending)), json_paths)
        for i, day in enumerate(pending):
            load_day(store, day, parsed, None if done or i else song_files)
    return store.read(etl.LOADED_DAYS)
