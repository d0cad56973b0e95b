"""How many songs play at the same moment.

A play adds one at its start and takes one away at its end. The running total
of these changes, in order of time, is the number of songs playing. Changes at
the same millisecond are added up first, so no order among them matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.functions.timefns import millis_to_timestamp
from playstar.operators.sequence import running_total
from playstar.plans.events import unique_plays, with_user

HOUR = 3_600_000


def timed_plays(plays: DataFrame) -> DataFrame:
    """Adds ``start`` and ``end`` (not included), in epoch milliseconds, at
    full length; plays without a length of a millisecond or more are left out."""
    length = (F.col("length").try_cast("decimal(18,5)") * 1000).cast("bigint")
    return plays.where(length > 0).select("*", F.col("ts").alias("start"), (F.col("ts") + length).alias("end"))


def _change(at: Column | str, change: int) -> Column:
    return F.struct((F.col(at) if isinstance(at, str) else at).alias("at"), F.lit(change).alias("change"))


def peak_concurrent_streams_hourly(listen_events: DataFrame) -> DataFrame:
    """Per UTC hour in which a song plays: plays started, the greatest number
    playing at once, and the first millisecond with that many."""
    plays = timed_plays(unique_plays(listen_events)).select("start", "end")
    # A play that runs into later hours changes nothing there, but is counted from their first moment.
    second_hour = F.col("start") - F.pmod("start", F.lit(HOUR)) + HOUR
    later_hours = F.when(second_hour < F.col("end"), F.sequence(second_hour, F.col("end") - 1, F.lit(HOUR).cast("bigint")))
    changes = F.concat(
        F.array(_change("start", 1), _change("end", -1)),
        F.coalesce(F.transform(later_hours, lambda t: _change(t, 0)), F.array().cast("array<struct<at:bigint,change:int>>")),
    )
    by_time = plays.select(F.inline(changes)).groupBy("at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") == 1).alias("started")
    )
    playing = running_total(by_time, ["at"], "change", "streams")
    hour = F.col("at") - F.pmod("at", F.lit(HOUR))
    # Of equal numbers the earliest time wins.
    peak = F.max(F.struct("streams", (-F.col("at")).alias("before")))
    hourly = playing.groupBy(hour.alias("hour")).agg(F.sum("started").alias("plays_started"), peak.alias("peak"))
    return hourly.where("peak.streams > 0").select(
        millis_to_timestamp("hour").alias("hour_start"), "plays_started",
        F.col("peak.streams").alias("peak_streams"), (-F.col("peak.before")).alias("peak_ts"),
    )


def _time_with(total: str, change: str, least: int) -> Column:
    """Milliseconds in which ``total`` is at least ``least``: the times at
    which it falls below that, less those at which it gets there."""
    now, before = F.col(total) >= least, F.col(total) - F.col(change) >= least
    return F.sum(F.when(now & ~before, -F.col("at")).when(before & ~now, F.col("at")).otherwise(0))


def shared_account_time(listen_events: DataFrame) -> DataFrame:
    """Users who play songs in two or more sessions at the same moment:
    milliseconds with any and with several sessions playing, the most sessions
    at once, and the first millisecond with several."""
    plays = timed_plays(with_user(unique_plays(listen_events)).where("user_id is not null"))
    changes = plays.select("user_id", "sessionId", F.inline(F.array(_change("start", 1), _change("end", -1))))
    # Every play ends, so totals are back at 0 where the next session or user begins.
    songs = changes.groupBy("user_id", "sessionId", "at").agg(F.sum("change").alias("change"))
    songs = running_total(songs, ["user_id", "sessionId", "at"], "change", "playing")
    silent_before = F.col("playing") == F.col("change")
    begins_or_ends = F.when(silent_before, 1).otherwise(-1)
    sessions = songs.where(silent_before != (F.col("playing") == 0)).groupBy("user_id", "at").agg(
        F.sum(begins_or_ends).alias("change")
    )
    sessions = running_total(sessions, ["user_id", "at"], "change", "playing")
    users = sessions.groupBy("user_id").agg(
        _time_with("playing", "change", 1).alias("listen_ms"),
        _time_with("playing", "change", 2).alias("shared_ms"),
        F.max("playing").alias("max_sessions"),
        F.min(F.when(F.col("playing") >= 2, F.col("at"))).alias("first_shared_ts"),
    )
    return users.where("max_sessions >= 2")
