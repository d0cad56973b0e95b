"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, and returns its result as a DataFrame.

These are the entry points a scheduler or a notebook calls; the logic lives in
the ``plans``, ``operators``, ``sources`` and ``streaming`` packages, which
work on DataFrames and know nothing about folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar import schemas
from playstar.plans import (
    activity,
    approx,
    catalog,
    clustering,
    concurrency,
    daily,
    etl,
    events,
    graph,
    incremental,
    matching,
    ml,
    provenance,
    quality,
    ratings,
    reports,
    royalties,
    sequences,
    star,
    user_versions,
)
from playstar.session import new_run_id, warehouse_dir
from playstar.sources import files
from playstar.sources import json_records as J
from playstar.sources import tables as src
from playstar.sources.store import TableStore
from playstar.streaming import core as stream_core
from playstar.streaming import etl as stream_loading
from playstar.streaming import queries as streams


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.decoded_plays(src.listen_events(spark, data_dir))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.song_catalog(spark, data_dir)


def _store(spark: SparkSession, job: str) -> TableStore:
    """Each job keeps its tables in its own catalog database."""
    return TableStore(spark, f"playstar_{job}")


def _fresh_store(spark: SparkSession, job: str) -> TableStore:
    """A new catalog database for jobs whose tables carry state from run to
    run (merges, appends): every call starts from an empty store."""
    return TableStore(spark, f"playstar_{job}_{new_run_id().replace('-', '_')}")


def _fresh_path(spark: SparkSession, job: str) -> str:
    return f"{warehouse_dir(spark)}/playstar_{job}/{new_run_id()}"


def songplays_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's distinct matched plays, without ids (input of reports)."""
    return star.songplay_rows(_plays(spark, data_dir), _catalog(spark, data_dir))


# ---- star schema -----------------------------------------------------------

def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songplays(_plays(spark, data_dir), _catalog(spark, data_dir))


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_users(_plays(spark, data_dir))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songs(_catalog(spark, data_dir))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_artists(_catalog(spark, data_dir))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_time(_plays(spark, data_dir))


def build_time_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_time(_plays(spark, data_dir), ts_unit="seconds", weekday="week")


def preview_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five fact rows in id order."""
    return star.first_songplays(_plays(spark, data_dir), _catalog(spark, data_dir))


def match_plays_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (play row, catalog row) pair of exactly equal artist and title,
    before any duplicate removal."""
    plays = star.plays_of(src.listen_events(spark, data_dir)).select(
        "ts", "userId", "sessionId", "itemInSession", "log_file", "artist", "song"
    )
    catalog = src.song_catalog(spark, data_dir).select("artist_name", "title", "song_id", "artist_id", "song_file")
    return star.match_catalog(plays, catalog).select(
        "p.ts", "p.userId", "p.sessionId", "p.itemInSession", "p.log_file", "c.song_id", "c.artist_id", "c.song_file"
    )


# ---- loading ----------------------------------------------------------------

def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "load_staging_events")
    etl.load_staging_events(store, src.raw_log_lines(spark, data_dir), src.json_paths(spark, data_dir))
    return store.read("staging_events")


def load_events_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "load_events_epoch_millis")
    etl.load_staging_events(store, src.raw_log_lines(spark, data_dir), src.json_paths(spark, data_dir),
                            ts_as_timestamp=True)
    return store.read("staging_events")


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "load_staging_songs")
    etl.load_staging_songs(store, src.song_files(spark, data_dir))
    return store.read("staging_songs")


def quarantine_rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "quarantine_rejected_log_lines")
    etl.load_staging_events(store, src.raw_log_lines(spark, data_dir), src.json_paths(spark, data_dir))
    return store.read(etl.EVENTS_QUARANTINE)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.load_staging(_store(spark, "load_staging"), src.raw_log_lines(spark, data_dir),
                            src.json_paths(spark, data_dir), src.song_files(spark, data_dir))


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    mapping = J.json_path_mapping(src.json_paths(spark, data_dir))
    return quality.load_audit_by_file(J.parse_log_lines(src.raw_log_lines(spark, data_dir), mapping))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    mapping = J.json_path_mapping(src.json_paths(spark, data_dir))
    return quality.quarantine_reason_counts(
        J.parse_log_lines(src.raw_log_lines(spark, data_dir), mapping),
        J.parse_song_files(src.song_files(spark, data_dir)),
    )


def null_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_constraint_report(src.raw_log_lines(spark, data_dir), src.json_paths(spark, data_dir),
                                          src.song_files(spark, data_dir))


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.run_etl(_store(spark, "run_etl"), src.raw_log_lines(spark, data_dir),
                       src.json_paths(spark, data_dir), src.song_files(spark, data_dir))


def run_etl_daily(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The job run for one log day after another. Name a ``database`` to go on
    from the days it holds; otherwise the tables are new."""
    store = TableStore(spark, database) if database else _fresh_store(spark, "run_etl_daily")
    return daily.run_etl_daily(store, src.raw_log_lines(spark, data_dir), src.json_paths(spark, data_dir),
                               src.song_files(spark, data_dir))


def trace_songplays_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return provenance.trace_songplays_to_lines(src.raw_log_lines(spark, data_dir), src.json_paths(spark, data_dir),
                                               src.song_files(spark, data_dir))


def songplays_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with its user's attributes as of its time."""
    store = _store(spark, "songplays_user_versions")
    user_versions.store_user_versions(store, star.type_log_rows(src.listen_events(spark, data_dir)))
    return user_versions.plays_with_versions(build_songplays(spark, data_dir), store.read("user_versions"))


def locate_lines(spark: SparkSession, root: str, json_paths_df: DataFrame) -> DataFrame:
    """Every line of the log files below ``root``: file, line_no, its load
    status (for a rejected line the reason) and its text."""
    parsed = J.parse_log_lines(files.read_log_lines(spark, root, root), J.json_path_mapping(json_paths_df))
    status = F.when(F.col(J.STATUS) == J.REJECTED, F.col(J.REASON)).otherwise(F.col(J.STATUS))
    return parsed.select(F.col("source_file").alias("file"), "line_no", status.alias("status"), "line")


def run_etl_from_files(spark: SparkSession, root: str, json_paths_df: DataFrame, database: str) -> DataFrame:
    """The whole job from raw files: every log file below ``root/log_data``
    and every song file below ``root/song_data``, at any depth."""
    return etl.run_etl(
        TableStore(spark, database),
        files.read_log_lines(spark, f"{root}/log_data", root),
        json_paths_df,
        files.read_song_files(spark, f"{root}/song_data", root),
    )


def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.populate_star(_store(spark, "populate_star"), _plays(spark, data_dir), _catalog(spark, data_dir))


# ---- quality ----------------------------------------------------------------

def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.verify_load(quality.audited_tables(src.listen_events(spark, data_dir), _catalog(spark, data_dir)))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_report(
        quality.audited_tables(src.listen_events(spark, data_dir), _catalog(spark, data_dir))
    )


# ---- songs playing at once --------------------------------------------------------

def peak_concurrent_streams_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.peak_concurrent_streams_hourly(src.listen_events(spark, data_dir))


def shared_account_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.shared_account_time(src.listen_events(spark, data_dir))


# ---- reports over the fact ---------------------------------------------------

def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_songs(songplays_rows(spark, data_dir), _catalog(spark, data_dir))


def catalog_freshness_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.catalog_freshness_by_release_year(songplays_rows(spark, data_dir), _catalog(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_artists(songplays_rows(spark, data_dir), _catalog(spark, data_dir))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_hour(songplays_rows(spark, data_dir))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_weekday(songplays_rows(spark, data_dir))


def plays_by_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_level_daily(songplays_rows(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_location(songplays_rows(spark, data_dir))


def plays_by_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_user_agent(songplays_rows(spark, data_dir))


def songplays_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, cat = _plays(spark, data_dir), _catalog(spark, data_dir)
    return reports.songplays_enriched(
        star.build_songplays(plays, cat), star.build_users(plays), star.build_songs(cat),
        star.build_artists(cat), star.build_time(plays),
    )


# ---- activity reports over distinct events -------------------------------------

def _user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.user_events(src.listen_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(_user_events(spark, data_dir))


def session_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_funnel_daily(src.listen_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(_user_events(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_listening_summary(_user_events(spark, data_dir))


def page_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.page_event_counts(_user_events(spark, data_dir))


def error_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.error_rate_by_day(_user_events(spark, data_dir))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.level_changes(_user_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.churned_users(src.listen_events(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_retention_cohorts(_user_events(spark, data_dir))


def listening_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listening_time_daily(_user_events(spark, data_dir))


def user_feedback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_feedback_counts(_user_events(spark, data_dir))


def ads_per_free_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.ads_per_free_user_daily(_user_events(spark, data_dir))


# ---- catalog --------------------------------------------------------------------

def catalog_artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_artist_stats(_catalog(spark, data_dir))


def catalog_songs_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_songs_by_decade(_catalog(spark, data_dir))


def artist_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.artist_geo_grid(_catalog(spark, data_dir))


def resolve_artist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.resolve_artist_conflicts(_catalog(spark, data_dir))


# ---- matching diagnostics -------------------------------------------------------

def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.unmatched_plays(src.listen_events(spark, data_dir), _catalog(spark, data_dir))


def ambiguous_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.ambiguous_catalog_matches(src.listen_events(spark, data_dir), _catalog(spark, data_dir))


def catalog_match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.catalog_match_rate_daily(events.unique_plays(src.listen_events(spark, data_dir)),
                                             _catalog(spark, data_dir))


def normalized_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.normalized_catalog_match(_plays(spark, data_dir), _catalog(spark, data_dir))


# ---- sequences --------------------------------------------------------------------

def dedup_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.dedup_log_events(src.listen_events(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.late_arrivals_report(src.listen_events(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = events.unique_plays(src.listen_events(spark, data_dir).where(F.col("userId") != ""))
    return sequences.repeat_listens(events.with_user(plays))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = events.unique_plays_with(src.listen_events(spark, data_dir), "sessionId", "ts", "itemInSession", "artist", "song")
    return sequences.next_song_transitions(plays)


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.sessionize_by_gap(_user_events(spark, data_dir))


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = star.type_log_rows(src.listen_events(spark, data_dir)).withColumnRenamed("userId", "user_id")
    return sequences.users_level_history(typed)


# ---- incremental and partitioned loads -----------------------------------------

def append_daily_batches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Appends the days not yet loaded to the table at ``path`` (default: a
    new one)."""
    plays = star.type_log_rows(star.plays_of(src.listen_events(spark, data_dir)), keep=("log_file",))
    return incremental.append_daily_batches(plays, _catalog(spark, data_dir),
                                            path or _fresh_path(spark, "append_daily_batches"))


def upsert_users_current(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Merges the log's plays into the users stored in ``database`` (default:
    a new one)."""
    store = TableStore(spark, database) if database else _fresh_store(spark, "upsert_users_current")
    plays = star.type_log_rows(star.plays_of(src.listen_events(spark, data_dir)), keep=("log_file",))
    return incremental.upsert_users_current(store, plays, new_run_id())


def backfill_staging_day(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Reloads each file date of the log into the staged events at ``path``
    (default: new ones)."""
    staged = incremental.staged_by_file_date(src.listen_events(spark, data_dir))
    path = path or _fresh_path(spark, "backfill_staging_day")
    incremental.backfill_staging(staged, path)
    return incremental.partition_counts(spark, path)


def write_songplays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.write_songplays_by_month(build_songplays(spark, data_dir),
                                                _fresh_path(spark, "write_songplays_by_month"))


# ---- approximate answers and samples ---------------------------------------------

def approx_distinct_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_listeners_per_song(songplays_rows(spark, data_dir))


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_unique_users(src.listen_events(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_session_duration_quantiles(session_summary(spark, data_dir))


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_songs(star.plays_of(src.listen_events(spark, data_dir)))


def sample_plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = star.plays_of(src.listen_events(spark, data_dir))
    return approx.first_arrivals(approx.sample_by_level(plays, {"free": 0.05, "paid": 0.01}, seed=42))


def song_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.song_approval(src.listen_events(spark, data_dir))


def artist_income_shares_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return royalties.artist_income_shares_monthly(songplays_rows(spark, data_dir))


def cluster_songplays_by_user_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the fact for lookups by user and by day; returns what each costs."""
    store = _store(spark, "cluster_songplays_by_user_and_day")
    clustering.store_clustered(store, build_songplays(spark, data_dir))
    return clustering.lookup_costs(store)


# ---- graphs ------------------------------------------------------------------------

def song_transition_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = next_song_transitions(spark, data_dir)
    return graph.pagerank(edges, ["artist", "song"], "transitions")


# ---- models ------------------------------------------------------------------------

def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.churn_prediction(_user_events(spark, data_dir))


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.upgrade_propensity(_user_events(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.song_recommendations(songplays_rows(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.user_segments(_user_events(spark, data_dir))


# ---- streaming ---------------------------------------------------------------------

def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log read as a stream of files, in arrival order."""
    return stream_core.file_stream(spark, src.table_glob(data_dir, "listen_events"), schemas.LISTEN_EVENTS_SCHEMA)


# Each of these jobs takes an ``out_dir`` that keeps its output and checkpoint:
# the next call with it reads only what has arrived since. Without one, a call
# starts anew.

def _stream_paths(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or _fresh_path(spark, job)
    return f"{base}/output", f"{base}/checkpoint"


def _windowed_job(spark: SparkSession, data_dir: str, job: str, out_dir: str | None, build, keys, columns) -> DataFrame:
    out, checkpoint = _stream_paths(spark, job, out_dir)
    sink = stream_core.ChangelogSink(out)
    streams.windowed_to_sink(build(_event_stream(spark, data_dir)), sink, checkpoint)
    return streams.read_final(spark, sink, keys, columns)


def stream_plays_per_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _windowed_job(spark, data_dir, "stream_plays_per_window", out_dir, streams.plays_per_window,
                         ["window_start"], ["window_start", "window_end", "plays", "paid_plays"])


def stream_error_counts_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _windowed_job(spark, data_dir, "stream_error_counts_hourly", out_dir, streams.error_counts_hourly,
                         ["window_start"], ["window_start", "window_end", "errors"])


def stream_trending_songs_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    counts = _windowed_job(spark, data_dir, "stream_trending_songs_hourly", out_dir, streams.song_counts_hourly,
                           ["window_start", "artist", "song"], ["window_start", "artist", "song", "plays"])
    return streams.top_songs_per_window(counts)


def stream_user_level_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _windowed_job(spark, data_dir, "stream_user_level_state", out_dir, streams.user_level_state,
                         ["user_id"], ["user_id", "level", "last_ts", "events"])


def stream_dedup_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, checkpoint = _stream_paths(spark, "stream_dedup_events", out_dir)
    streams.dedup_stream(_event_stream(spark, data_dir), out, checkpoint)
    return spark.read.parquet(out).select(*schemas.LOG_COLUMNS, "log_file")


def stream_sessions_by_gap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two chained streams: the log deduplicated at first arrival, then
    per-user gap sessions kept in state over that stream."""
    base = out_dir or _fresh_path(spark, "stream_sessions_by_gap")
    unique_out, sessions_out = f"{base}/unique_events", f"{base}/sessions"
    streams.dedup_stream(_event_stream(spark, data_dir), unique_out, f"{base}/checkpoint_unique")
    unique = stream_core.file_stream(
        spark, f"{unique_out}/batch=*/*.parquet",
        spark.read.parquet(unique_out).drop("batch").schema,
    )
    sink = stream_core.ChangelogSink(sessions_out)
    streams.sessions_stream(unique, sink, f"{base}/checkpoint_sessions", sequences.SESSION_GAP_MS)
    return streams.final_sessions(spark, sink)


def stream_songplays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out, checkpoint = _stream_paths(spark, "stream_songplays", out_dir)
    streams.songplays_stream(_event_stream(spark, data_dir), _catalog(spark, data_dir), out, checkpoint)
    return spark.read.parquet(out).select(*schemas.SONGPLAY_BUSINESS_COLUMNS)


def stream_load_log_files(spark: SparkSession, log_dir: str, json_paths_df: DataFrame, out_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Stage the log files below ``log_dir`` as they arrive, up to
    ``files_per_batch`` files per micro-batch (default: up to
    ``streaming.etl.BATCH_BYTES``); returns the staged rows.
    Rerunning with the same ``out_dir`` resumes from its checkpoint and loads
    only files not loaded yet."""
    tables = stream_loading.StreamedTables(spark, out_dir)
    mapping = J.json_path_mapping(json_paths_df)
    stream_core.run_until_idle(
        stream_loading.log_stream(tables, log_dir, mapping, f"{out_dir}/checkpoint", files_per_batch))
    return tables.read(schemas.STAGING_EVENTS.name)


def stream_etl(spark: SparkSession, log_dir: str, song_dir: str, json_paths_df: DataFrame, out_dir: str,
               checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """The whole job over the log and song files that have arrived below two
    folders since the last call with this ``checkpoint``; returns the row
    counts of the seven tables below ``out_dir``, which
    ``StreamedTables(spark, out_dir).read`` reads.

    A micro-batch takes up to ``files_per_batch`` files of each kind (default:
    up to ``streaming.etl.BATCH_BYTES`` of each, however many files). After a
    stop at any point, the next call goes on without loading a file twice."""
    tables = stream_loading.StreamedTables(spark, out_dir)
    mapping = J.json_path_mapping(json_paths_df)
    stream_core.run_until_idle(
        stream_loading.load_stream(tables, log_dir, song_dir, mapping, checkpoint, files_per_batch))
    return tables.row_counts()
