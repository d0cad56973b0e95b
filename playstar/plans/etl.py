"""The load job: raw JSON into typed staging tables, then the star schema.

Steps, each replacing its tables whole (see ``sources.store``):

1. ``load_staging_events`` - log lines through the JSON path mapping into
   ``staging_events``; rejected lines, with file, line number and reason, into
   ``quarantine_log_lines``.
2. ``load_staging_songs`` - song files by key name into ``staging_songs``;
   rejected files into ``quarantine_song_files``.
3. ``populate_star`` - the five star tables from the staged rows. Every star
   table is written completely (a null in a required column fails the write)
   before any of them is published, so a failure leaves the old star tables.

Each input is parsed and written once, partitioned by status; the staged and
the quarantine table each show their partition.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.plans import star
from playstar.session import new_run_id
from playstar.sources import json_records as J
from playstar.sources.store import TableStore

EVENTS_QUARANTINE = "quarantine_log_lines"
SONGS_QUARANTINE = "quarantine_song_files"
LOADED_DAYS = "loaded_days"
SORT_KEYS = {t.name: t.sort_key for t in S.STAR_TABLES if t.sort_key}
# What a quarantine table keeps of a rejected line or file: its place and its text.
LINE_COLUMNS = (("source_file", "line_no"), "line")
FILE_COLUMNS = (("path",), "body")
STAR_NAMES = tuple(t.name for t in S.STAR_TABLES)
ALL_NAMES = tuple(t.name for t in S.ALL_TABLES)


@dataclass(frozen=True)
class LoadCounts:
    table_name: str
    loaded_rows: int
    rejected_rows: int
    skipped_rows: int


def _load(
    store: TableStore,
    parsed: DataFrame,
    spec: S.TableSpec,
    quarantine: str,
    id_cols: tuple[str, ...],
    text_col: str,
    run_id: str,
    append: bool = False,
) -> LoadCounts:
    """Write the parsed rows once, partitioned by status, and let each of the
    two tables show its own. Only rejected rows keep their text and place.
    ``append`` adds to the rows of earlier runs."""
    rows = parsed_rows(parsed, spec, id_cols, text_col)
    earlier = store.stored(spec.name)[-1] if append and store.exists(spec.name) else None
    if earlier and "load_status" not in store.read(earlier).columns:
        earlier = None  # created empty, never loaded
    before = _status_counts(store, earlier) if earlier else Counter()
    if earlier:
        rows.write.insertInto(store.qualified(earlier))
    stored = earlier or store.stage(spec.name, rows, run_id, partition_by=["load_status"])
    show_loaded_and_rejected(store, stored, spec, quarantine, id_cols, text_col)
    store.drop_stored(spec.name, keep=stored)
    counts = _status_counts(store, stored) - before
    return LoadCounts(spec.name, counts[J.LOADED], counts[J.REJECTED], counts[J.SKIPPED])


def parsed_rows(parsed: DataFrame, spec: S.TableSpec, id_cols: tuple[str, ...], text_col: str, *keep: str) -> DataFrame:
    """The columns of a staging table, of its quarantine, the status, and the
    input columns ``keep``."""
    is_rejected = F.col(J.STATUS) == J.REJECTED
    place = [F.when(is_rejected, F.col(c)).alias(c) for c in (*id_cols, text_col)]
    return parsed.select(*spec.columns, *place, F.col(J.REASON).alias("reason"), F.col(J.STATUS).alias("load_status"), *keep)


def show_loaded_and_rejected(store: TableStore, stored: str, spec: S.TableSpec, quarantine: str,
                             id_cols: tuple[str, ...], text_col: str, where: str = "true") -> None:
    store.publish(spec.name, stored, spec.columns, f"load_status = '{J.LOADED}' AND {where}")
    store.publish(quarantine, stored, (*id_cols, "reason", text_col), f"load_status = '{J.REJECTED}' AND {where}")


def _status_counts(store: TableStore, stored: str) -> Counter:
    return Counter({r["load_status"]: r["count"] for r in store.read(stored).groupBy("load_status").count().collect()})


def load_staging_events(
    store: TableStore,
    raw_lines: DataFrame,
    json_paths: DataFrame,
    run_id: str | None = None,
    ts_as_timestamp: bool = False,
    append: bool = False,
) -> LoadCounts:
    """Stage log lines; ``ts_as_timestamp`` reads ts as epoch milliseconds
    into a timestamp column instead of keeping the number. ``append`` keeps
    the rows staged before."""
    mapping = J.json_path_mapping(json_paths)
    parsed = J.parse_log_lines(raw_lines, mapping, ts_as_timestamp=ts_as_timestamp)
    return _load(store, parsed, S.STAGING_EVENTS, EVENTS_QUARANTINE, *LINE_COLUMNS, run_id or new_run_id(), append)


def load_staging_songs(store: TableStore, song_files: DataFrame, run_id: str | None = None,
                       append: bool = False) -> LoadCounts:
    parsed = J.parse_song_files(song_files)
    return _load(store, parsed, S.STAGING_SONGS, SONGS_QUARANTINE, *FILE_COLUMNS, run_id or new_run_id(), append)


def load_staging(store: TableStore, raw_lines: DataFrame, json_paths: DataFrame, song_files: DataFrame,
                 run_id: str | None = None, append: bool = False) -> DataFrame:
    """Events, then songs; one row of loaded / rejected / skipped counts per
    staging table."""
    run_id = run_id or new_run_id()
    counts = [
        load_staging_events(store, raw_lines, json_paths, run_id, append=append),
        load_staging_songs(store, song_files, run_id, append),
    ]
    return store.spark.createDataFrame(
        [(c.table_name, c.loaded_rows, c.rejected_rows, c.skipped_rows) for c in counts],
        "table_name string, loaded_rows bigint, rejected_rows bigint, skipped_rows bigint",
    )


def populate_star(store: TableStore, plays: DataFrame, catalog: DataFrame, run_id: str | None = None) -> DataFrame:
    """Build and replace the five star tables; returns their row counts.

    users, artists and time are stored clustered on their key."""
    tables = star.build_star(plays, catalog, guard=True)
    store.replace(tables, sort_keys=SORT_KEYS, run_id=run_id)
    return store.row_counts(STAR_NAMES)


def reset_tables(store: TableStore) -> DataFrame:
    """Drop the seven tables, the rejected input and the record of loaded days
    with all their data, and create the seven empty. One row per table:
    rows_removed, and row_count, its rows now."""
    removed = {n: store.read(n).count() if store.exists(n) else 0 for n in ALL_NAMES}
    store.drop_tables([*ALL_NAMES, EVENTS_QUARANTINE, SONGS_QUARANTINE, LOADED_DAYS])
    store.create_tables(S.ALL_TABLES)
    rows = [(n, removed[n], store.read(n).count()) for n in ALL_NAMES]
    return store.spark.createDataFrame(rows, "table_name string, rows_removed bigint, row_count bigint")


def append_star(store: TableStore, plays: DataFrame, catalog: DataFrame) -> None:
    """Insert the star rows into the existing tables by position, without
    replacing anything: the original warehouse job's behaviour, where a
    second run without a reset doubles every table. Fact ids continue from
    the greatest stored id."""
    start = 0
    if store.exists("songplays"):
        top = store.read("songplays").agg(F.max("songplay_id")).first()[0]
        start = 0 if top is None else int(top) + 1
    built = {
        "songplays": star.build_songplays(plays, catalog, start_id=start),
        "users": star.build_users(plays),
        "songs": star.build_songs(catalog),
        "artists": star.build_artists(catalog),
        "time": star.build_time(plays),
    }
    for spec in S.STAR_TABLES:
        store.insert(spec, built[spec.name])


def run_etl(store: TableStore, raw_lines: DataFrame, json_paths: DataFrame, song_files: DataFrame,
            mode: str = "overwrite") -> DataFrame:
    """The whole job. ``mode='overwrite'`` (default) replaces every table,
    so rerunning it, also after a stop part-way, gives the same tables as
    one clean run. ``mode='append'`` adds the input to the staged rows and
    inserts the star rows of everything staged into the stored tables, as the
    original job did."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    run_id = new_run_id()
    load_staging(store, raw_lines, json_paths, song_files, run_id, append=mode == "append")
    staged_events = store.read(S.STAGING_EVENTS.name)
    staged_songs = store.read(S.STAGING_SONGS.name)
    if mode == "overwrite":
        populate_star(store, star.plays_of(staged_events), staged_songs, run_id)
    else:
        append_star(store, star.plays_of(staged_events), staged_songs)
    return store.row_counts(ALL_NAMES)
