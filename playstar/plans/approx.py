"""Approximate and sampled answers with stated error bounds.

* distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
  each task keeps a fixed-size sketch per group, sketches merge in the
  shuffle, and small groups stay in the sketch's exact list mode;
* quantiles use Spark's Greenwald-Khanna ``percentile_approx``, whose result
  is always a value of the input;
* heavy hitters come from Spark's frequent-items sketch, whose size does not
  grow with the data;
* sampling keeps a row when a seeded hash of the row falls below the
  stratum's probability, so the sample does not depend on partitioning or
  row order and the same seed always gives the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar import schemas as S

# log2 of the HLL register count: relative standard error about 0.8%.
HLL_LG_K = 14


def _hll_count(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("long")


def approx_distinct_listeners_per_song(rows: DataFrame) -> DataFrame:
    """Per song of the fact, an estimate of its distinct listeners."""
    return rows.groupBy("song_id").agg(_hll_count("user_id").alias("listeners"))


def approx_daily_unique_users(listen_events: DataFrame) -> DataFrame:
    """Per UTC day, an estimate of distinct non-empty userId values."""
    from playstar.functions.timefns import utc_date_of_millis

    return listen_events.where(F.col("userId") != "").groupBy(
        utc_date_of_millis("ts").alias("event_date")
    ).agg(_hll_count("userId").alias("users"))


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of session duration in seconds;
    rank error at most 1/accuracy of the session count."""
    duration = ((F.col("end_ts") - F.col("start_ts")) / 1000).cast("double")
    q = F.percentile_approx(duration, [0.5, 0.9, 0.99], accuracy)
    return sessions.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_songs(plays: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """(artist, song) pairs holding at least ``share`` of all plays with
    non-null artist and song, with their estimated play counts. Each task
    tracks ``tracked`` pairs at most; an estimate is never below the true
    count and at most 3.5 / ``tracked`` of all plays above it."""
    named = plays.where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    # One text per pair: the artist's length, a space, artist and song.
    pair = named.select(F.concat(F.length("artist").cast("string"), F.lit(" "), "artist", "song").alias("pair"))
    found = pair.agg(
        F.expr(f"approx_top_k(pair, {math.ceil(2 / share)}, {tracked})").alias("top"), F.count("*").alias("n")
    ).select("n", F.explode("top").alias("t")).select("n", "t.item", F.col("t.count").alias("est_plays"))
    digits = F.substring_index("item", " ", 1)
    start = F.length(digits) + 2
    return found.where(F.col("est_plays") >= share * F.col("n")).select(
        F.substr("item", start, digits.cast("int")).alias("artist"),
        F.substr("item", start + digits.cast("int")).alias("song"),
        F.col("est_plays").cast("long"),
    )


def sample_by_level(plays: DataFrame, fractions: dict[str, float], seed: int = 42) -> DataFrame:
    """Keep each event independently with the probability of its ``level``
    (other levels never), decided by a seeded 64-bit hash of the log columns,
    so that all copies of an event are kept or left together."""
    u = F.xxhash64(*S.LOG_COLUMNS, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    p = F.lit(0.0)
    for level, fraction in fractions.items():
        p = F.when(F.col("level") == F.lit(level), F.lit(fraction)).otherwise(p)
    return plays.where(u < p)


def first_arrivals(listen_events: DataFrame) -> DataFrame:
    """Distinct events (log_file ignored), each with the least file it
    arrived in."""
    return listen_events.groupBy(*S.LOG_COLUMNS).agg(F.min("log_file").alias("log_file"))
