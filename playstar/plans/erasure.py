"""Erase the personal data of users who cancelled.

The tables are stored in parts, by a hash of the user or by the day. Only parts
that hold rows to erase are written anew, without them; Spark then removes the
old files. All other files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.timefns import millis_to_second
from playstar.plans import star
from playstar.session import new_run_id
from playstar.sources.store import TableStore

CANCELLED_PAGE = "Cancellation Confirmation"
# Tables with personal data, and their column with the user.
USER_COLUMNS = {"staging_events": "userId", "songplays": "user_id", "users": "user_id"}
_TO_ERASE = "users_to_erase"


def store_in_parts(store: TableStore, tables: dict[str, DataFrame], parts: int = 16) -> None:
    """Replace the tables of USER_COLUMNS and time, stored for erasure. Raise
    ``parts`` with the data, so that one part stays quick to rewrite."""
    run_id = new_run_id()
    for name, rows in tables.items():
        if name in USER_COLUMNS:
            part = F.pmod(F.hash(USER_COLUMNS[name]), F.lit(parts)).cast("string")
        else:
            part = F.date_format("start_time", "yyyy-MM-dd")
        # Rebalancing splits the part of a very active user over several files.
        stored = store.stage(name, rows.withColumn("part", part).hint("rebalance", "part"), run_id, partition_by=["part"])
        store.publish(name, stored, rows.columns)
        store.drop_stored(name, keep=stored)


def _erase(store: TableStore, name: str, gone: DataFrame, key: str) -> tuple[str, int, int]:
    """Rewrite the parts of a table that hold keys of ``gone``."""
    stored = store.stored(name)[-1]
    rows = store.read(stored)
    hit = rows.join(gone, key, "left_semi").groupBy("part").count()
    removed = {r.part: r["count"] for r in hit.collect()}  # one row per part
    there = {r.part: r["count"] for r in rows.groupBy("part").count().collect()}
    kept = rows.where(F.col("part").isin([p for p, n in removed.items() if n < there[p]])).join(gone, key, "left_anti")
    if any(n < there[p] for p, n in removed.items()):
        store.overwrite_parts(stored, kept.select(rows.columns).hint("rebalance", "part"), "part")
    for part, n in removed.items():
        if n == there[part]:
            store.spark.sql(f"ALTER TABLE {store.qualified(stored)} DROP IF EXISTS PARTITION (part = '{part}')")
    return name, sum(there.values()), sum(removed.values())


def erase_cancelled_users(store: TableStore) -> DataFrame:
    """Erase all rows of users with a cancellation among the staged events from
    staging_events, songplays and users, and the times at which nobody else
    played. Rows without a user stay. Returns table_name, rows_before,
    rows_removed.

    The users found are stored first and dropped last: after a stop, the next
    run goes on with them even if their cancellations are erased already."""
    cancelled = store.read("staging_events").where(F.col("page") == CANCELLED_PAGE).select("userId")
    cancelled = cancelled.where("userId is not null").distinct()
    if store.exists(_TO_ERASE):
        cancelled = cancelled.union(store.read(_TO_ERASE)).distinct()
    store.replace({_TO_ERASE: cancelled})
    users = store.read(_TO_ERASE)
    counts = [_erase(store, name, users.toDF(key), key) for name, key in USER_COLUMNS.items()]
    played = star.plays_of(store.read("staging_events")).select(millis_to_second("ts").alias("start_time")).distinct()
    silent = store.read("time").select("start_time").join(played, "start_time", "left_anti")
    # Stored, since the times to remove are found in the table they leave.
    store.replace({"times_to_erase": silent})
    counts.append(_erase(store, "time", store.read("times_to_erase"), "start_time"))
    store.drop_tables(["times_to_erase", _TO_ERASE])
    return store.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint")
