"""The songplays fact stored so that one user's rows and one day's rows are
both found in few of its parts.

Rows are cut by time into slices of equal size, and each slice by user into
parts of equal size. A day lies in few slices, and a user in few parts of each
slice. A table sorted by time alone would be read whole for most users.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.operators.keys import assign_dense_ids
from playstar.session import new_run_id
from playstar.sources.store import TableStore

TABLE, BOUNDS = "songplays_clustered", "songplays_clustered_bounds"


def store_clustered(store: TableStore, songplays: DataFrame, slices: int = 8) -> None:
    """Replace the clustered table by ``songplays``, whose ids must run from 0
    in order of time. It gets ``slices`` times ``slices`` parts, each a folder
    of its own, and a small table of each part's users and days."""
    rows = max(songplays.count(), 1)
    sliced = songplays.withColumn("slice", F.floor(F.col("songplay_id") * slices / rows))
    placed = assign_dense_ids(sliced, ["slice", "user_id", "songplay_id"], "place")
    part = F.floor(F.col("place") * (slices * slices) / rows).cast("int").alias("part")
    stored = store.stage(TABLE, placed.select(*S.SONGPLAYS.columns, part), new_run_id(), partition_by=["part"])
    store.publish(TABLE, stored)
    store.drop_stored(TABLE, keep=stored)
    day = F.to_date("start_time")
    bounds = store.read(TABLE).groupBy("part").agg(
        F.count("*").alias("rows"), F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
    )
    store.replace({BOUNDS: bounds})


def _plays_with(store: TableStore, name: str, value: Column, found: Column) -> DataFrame:
    holding = store.read(BOUNDS).where(value.between(F.col(f"first_{name}"), F.col(f"last_{name}")))
    parts = [r.part for r in holding.select("part").collect()]  # one row a part
    return store.read(TABLE).where(F.col("part").isin(parts) & found).select(S.SONGPLAYS.columns)


def plays_of_user(store: TableStore, user_id: int) -> DataFrame:
    """The user's rows, from the parts that may hold some."""
    return _plays_with(store, "user", F.lit(user_id), F.col("user_id") == user_id)


def plays_of_day(store: TableStore, day: datetime.date) -> DataFrame:
    """The day's rows, from the parts that may hold some."""
    return _plays_with(store, "day", F.lit(day), F.to_date("start_time") == F.lit(day))


def lookup_costs(store: TableStore) -> DataFrame:
    """How many parts it takes to look up each user and each day:
    looked_up_by, value, rows_found, parts_read, parts_total."""
    bounds = store.read(BOUNDS).collect()  # one row a part

    def costs(name: str, value: Column) -> DataFrame:
        counts = store.read(TABLE).groupBy(value.alias("value")).agg(F.count("*").alias("rows_found"))
        read = [F.col("value").between(b[f"first_{name}"], b[f"last_{name}"]).cast("bigint") for b in bounds]
        return counts.select(
            F.lit(name).alias("looked_up_by"), F.col("value").cast("string"), "rows_found",
            sum(read, F.lit(0).cast("bigint")).alias("parts_read"), F.lit(len(bounds)).cast("bigint").alias("parts_total"),
        )

    return costs("user", F.col("user_id")).unionByName(costs("day", F.to_date("start_time")))
