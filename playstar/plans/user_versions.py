"""Dated versions of each user's attributes, and the one valid at each play.

A user whose level changes has several rows in the users dimension, so a join
on the user id multiplies plays. Here versions and plays are put into one
order of user and time, and every play takes over the last version before it:
one ordered pass instead of a join on a range of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.timefns import millis_to_second
from playstar.operators.sequence import carry_forward, position_rows, with_neighbour
from playstar.sources.store import TableStore

ATTRIBUTES = ("first_name", "last_name", "gender", "level")


def user_versions(events: DataFrame) -> DataFrame:
    """user_id, valid_from, valid_to (not included; null: still valid) and the
    attributes, from typed events of any page. What a user's last event in a
    second says holds for that second."""
    named = events.where("userId is not null").select(
        F.col("userId").alias("user_id"), millis_to_second("ts").alias("second"), "ts", "itemInSession",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
    )
    last = F.max(F.struct("ts", "itemInSession", *ATTRIBUTES))
    seconds = named.groupBy("user_id", "second").agg(last.alias("last")).select(
        "user_id", "second", F.struct(*[F.col(f"last.{a}") for a in ATTRIBUTES]).alias("now")
    )
    ordered = with_neighbour(position_rows(seconds, ["user_id"], ["second"]), ["user_id"], ["now"])
    starts = ordered.where(~F.col("now").eqNullSafe(F.col("prev_now"))).select("user_id", "second", "now")
    dated = with_neighbour(position_rows(starts, ["user_id"], ["second"]), ["user_id"], ["second"], "next")
    return dated.select("user_id", F.col("second").alias("valid_from"), F.col("next_second").alias("valid_to"), "now.*")


def plays_with_versions(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Each row of the fact (songplay_id, user_id, start_time) once, with the
    version of its user valid at its time."""
    version = F.struct("valid_from", "valid_to", *ATTRIBUTES)
    no_id = F.lit(None).cast("bigint")
    # Nulls come first: a version precedes the plays of its first second.
    timeline = versions.select("user_id", F.col("valid_from").alias("start_time"), no_id.alias("songplay_id"), version.alias("own"))
    plays = fact.select("user_id", "start_time", "songplay_id").withColumn("own", F.lit(None).cast(timeline.schema["own"].dataType))
    ordered = position_rows(timeline.unionByName(plays), ["user_id"], ["start_time", "songplay_id"])
    found = carry_forward(ordered, ["user_id"], "own", "version").where("songplay_id is not null")
    return found.select("songplay_id", "user_id", "start_time", "version.*")


def store_user_versions(store: TableStore, events: DataFrame) -> None:
    """Replace the stored table ``user_versions``."""
    store.replace({"user_versions": user_versions(events)})
