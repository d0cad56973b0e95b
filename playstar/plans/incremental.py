"""Incremental and partitioned loads.

* ``append_daily_batches`` - the fact loaded one log day at a time, ids
  continuing from the stored rows, restartable at the first day not loaded.
* ``upsert_users_current`` - a users table with one current row per user,
  merged day by day.
* ``backfill_staging_day`` - staged events stored partitioned by file date,
  one date replaced at a time.
* ``write_songplays_by_month`` - the fact partitioned by year and month.

Partition replacement uses Spark's dynamic partition overwrite, so a rerun
of a day rewrites exactly that day's folder and leaves the others alone.
The other per-day loops first write the typed input with a folder per day, so
that each day's run reads only its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar import schemas as S
from playstar.functions.timefns import date_from_file_name, millis_to_timestamp
from playstar.operators.constraints import require_not_null
from playstar.plans import star
from playstar.session import cut_lineage
from playstar.sources.store import TableStore


def _days(by_day: DataFrame, col: str) -> list[dt.date]:
    # One row per calendar day present: bounded by the calendar, not the data.
    return sorted(r[0] for r in by_day.select(col).where(F.col(col).isNotNull()).distinct().collect())


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows written below ``path`` by earlier runs; none before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


# --------------------------------------------------------------------------
# Fact appended per log day
# --------------------------------------------------------------------------

def append_daily_batches(
    plays: DataFrame,
    catalog: DataFrame,
    path: str,
    days: list[dt.date] | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Append daily batches of fact rows to the table at ``path``.

    ``plays`` are typed plays carrying ``log_file``; a batch is every play
    whose file name carries the same date, deduplicated on its own. Batches
    run one after another in date order, and a batch's ids start at the number
    of rows stored before it. A day is recorded in ``<path>/_loaded_days`` once
    its rows are stored, and recorded days are skipped, so a restart resumes at
    the first day not loaded. ``days`` limits the call to some dates (a daily
    run passes one), ``stop_after`` to the first n pending ones. A day's rows
    replace that day's partition (``batch_date``), so a day written but not
    recorded is rewritten, never doubled.
    """
    spark = plays.sparkSession
    table_path, days_path = f"{path}/songplays", f"{path}/_loaded_days"
    table_schema = T.StructType([*S.SONGPLAYS.schema.fields, T.StructField("batch_date", T.DateType())])
    days_schema = T.StructType([T.StructField("batch_date", T.DateType())])
    batched = plays.withColumn("batch_date", date_from_file_name("log_file"))
    loaded = {r[0] for r in _stored(spark, days_path, days_schema).collect()}
    pending = sorted(set(_days(batched, "batch_date") if days is None else days) - loaded)[:stop_after]
    if loaded and pending and pending[0] < max(loaded):
        raise ValueError("daily batches must be appended in date order")
    if not pending:
        return _stored(spark, table_path, table_schema)
    # All pending days are matched and numbered at once, in the order of the
    # batches; each batch then reads its own rows.
    start = _stored(spark, table_path, table_schema).where(F.col("batch_date").isin(sorted(loaded))).count()
    rows = star.songplay_rows_by(batched.where(F.col("batch_date").isin(pending)), catalog, "batch_date", distinct=False)
    fact = star.number_songplays(rows, "batch_date", start=start, distinct=True)
    for day in pending:
        own = require_not_null(fact.where(F.col("batch_date") == F.lit(day)), S.SONGPLAYS.required, "songplays")
        _overwrite_partitions(own.select(table_schema.names), table_path, "batch_date")
        spark.createDataFrame([(day,)], days_schema).write.mode("append").parquet(days_path)
    return _stored(spark, table_path, table_schema)


# --------------------------------------------------------------------------
# Users table merged per day
# --------------------------------------------------------------------------

def _latest(df: DataFrame) -> DataFrame:
    """Per user the attributes of the latest play: greatest ts, then level,
    first_name, last_name, gender (nulls lowest)."""
    order = F.struct("ts", "level", "first_name", "last_name", "gender")
    return df.groupBy("user_id").agg(F.max(order).alias("w")).select(
        "user_id", "w.first_name", "w.last_name", "w.gender", "w.level", "w.ts"
    )


def _user_rows(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", "ts",
    )


def upsert_users_day(store: TableStore, day_plays: DataFrame, run_id: str) -> None:
    """Merge one day's plays into the stored ``users_current`` table: new
    users are inserted, a stored user changes only when the day's latest
    play is later (or ties and wins). Merging a day twice changes nothing."""
    incoming = _latest(_user_rows(day_plays))
    if store.exists("users_current"):
        current = store.read("users_current").select(
            "user_id", "first_name", "last_name", "gender", "level", "ts"
        )
        incoming = _latest(current.unionByName(incoming))
    store.replace({"users_current": incoming}, run_id=run_id)


def upsert_users_current(store: TableStore, plays: DataFrame, run_id: str) -> DataFrame:
    """Merge plays into the stored users table, one day after another (date in
    ``log_file``; undated plays come first). The merge keeps, per user, the
    greatest (ts, level, names, gender), so merging a day again changes
    nothing."""
    day = F.coalesce(date_from_file_name("log_file"), F.lit(dt.date(1970, 1, 1)))
    by_day = cut_lineage(plays.withColumn("_day", day), "_day")
    for i, day in enumerate(_days(by_day, "_day")):
        upsert_users_day(store, by_day.where(F.col("_day") == F.lit(day)), f"{run_id}-{i:05d}")
    return store.read("users_current").select(
        "user_id", "first_name", "last_name", "gender", "level",
        millis_to_timestamp("ts").alias("last_play_time"),
    )


# --------------------------------------------------------------------------
# Staged events partitioned by file date
# --------------------------------------------------------------------------

def staged_by_file_date(listen_events: DataFrame) -> DataFrame:
    """Decoded log rows typed as staged lines, with the date of their file."""
    typed = star.type_log_rows(listen_events, keep=("log_file",))
    return typed.withColumn("file_date", date_from_file_name("log_file")).drop("log_file")


def backfill_staging_day(staged: DataFrame, path: str, day: dt.date) -> None:
    """Replace the partition of ``day`` with the staged rows of that file
    date; other partitions stay as they are."""
    _overwrite_partitions(staged.where(F.col("file_date") == F.lit(day)), path, "file_date")


def backfill_staging(staged: DataFrame, path: str) -> None:
    """Backfill every file date present, one after another."""
    by_day = cut_lineage(staged, "file_date")
    for day in _days(by_day, "file_date"):
        backfill_staging_day(by_day, path, day)


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per stored file-date partition."""
    stored = spark.read.parquet(path)
    return stored.groupBy("file_date").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


# --------------------------------------------------------------------------
# Fact partitioned by month
# --------------------------------------------------------------------------

def write_songplays_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by year and month of start_time (present
    partitions are replaced) and return rows per partition."""
    dated = fact.withColumn("year", F.year("start_time").cast("int")).withColumn(
        "month", F.month("start_time").cast("int")
    )
    # Sorting inside each task keeps one open file per task at a time; no
    # shuffle by month, which would put a busy month into a single task.
    _overwrite_partitions(dated.sortWithinPartitions("year", "month"), path, "year", "month")
    stored = fact.sparkSession.read.parquet(path)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
