"""Jobs checked against plain-Python computations or other jobs."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, duck_rows, rows_of
from playstar import jobs
from playstar.plans import star


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _fold(s):
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


def test_normalized_match_equals_python(spark, folder):
    plays = star.decoded_plays(spark.read.parquet(f"{folder}/listen_events.parquet")).collect()
    catalog = spark.read.parquet(f"{folder}/song_catalog.parquet").collect()
    by_key = {}
    for c in catalog:
        if c["artist_name"] is not None and c["title"] is not None:
            by_key.setdefault((_fold(c["artist_name"]), _fold(c["title"])), set()).add(
                (c["song_id"], c["artist_id"], c["artist_name"], c["title"]))
    want = {}
    for p in plays:
        if p["artist"] is None or p["song"] is None:
            continue
        second = p["ts"] // 1000
        for song_id, artist_id, name, title in by_key.get((_fold(p["artist"]), _fold(p["song"])), ()):
            key = (second, p["userId"], p["level"], song_id, artist_id, p["sessionId"], p["location"],
                   p["userAgent"])
            want[key] = want.get(key, False) or (name == p["artist"] and title == p["song"])
    got = jobs.normalized_catalog_match(spark, folder).select(
        F.unix_seconds(F.col("start_time").cast("timestamp")).alias("s"), *[c for c in (
            "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent", "exact_match")]
    ).collect()
    assert {tuple(r[:-1]): r[-1] for r in got} == want
    assert len(got) == len(want)


def test_time_as_written_as_text(spark, folder):
    got = rows_of(jobs.build_time_as_written(spark, folder).select(
        F.regexp_replace(F.date_format("start_time", "yyyy-MM-dd HH:mm:ss"), "^[+]", ""), "hour", "day", "week", "month", "year", "weekday"))
    want = duck_rows(duck(folder, ["listen_events"]), f"""
        WITH {star.TYPED_EVENTS_SQL},
        t AS (SELECT DISTINCT make_timestamp(ts * 1000000) AS s FROM typed_plays)
        SELECT strftime(s, '%Y-%m-%d %H:%M:%S'), CAST(hour(s) AS INTEGER), CAST(day(s) AS INTEGER),
               CAST(weekofyear(s) AS INTEGER), CAST(month(s) AS INTEGER), CAST(year(s) AS INTEGER),
               CAST(weekofyear(s) AS INTEGER)
        FROM t""")
    assert_same_rows(got, want)


def test_epoch_millis_load_equals_staged_rows(spark, folder):
    staged = jobs.load_staging_events(spark, folder).withColumn(
        "ts", F.timestamp_add("MILLISECOND", F.col("ts"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    assert_same_rows(rows_of(jobs.load_events_epoch_millis(spark, folder)), rows_of(staged))


def test_whole_job_counts(spark, folder):
    counts = {r[0]: r[1] for r in jobs.run_etl(spark, folder).collect()}
    assert counts["staging_events"] == jobs.load_staging_events(spark, folder).count()
    assert counts["staging_songs"] == jobs.load_staging_songs(spark, folder).count()
    assert set(counts) == {"staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"}


def test_verify_load_counts(spark, folder):
    report = {r["table_name"]: r for r in jobs.verify_load(spark, folder).collect()}
    assert report["songplays"]["row_count"] == jobs.build_songplays(spark, folder).count()
    assert report["songplays"]["duplicate_keys"] == 0
    dups = jobs.duplicate_key_report(spark, folder).groupBy("table_name").count().collect()
    assert {r[0]: r[1] for r in dups} == {k: v["duplicate_keys"] for k, v in report.items() if v["duplicate_keys"]}


def test_quarantine_reason_counts_add_up(spark, folder):
    counts = jobs.quarantine_reason_counts(spark, folder).collect()
    events = sum(r["rejected"] for r in counts if r["table_name"] == "staging_events")
    assert events == jobs.quarantine_rejected_log_lines(spark, folder).count()
    load = {r["table_name"]: r for r in jobs.load_staging(spark, folder).collect()}
    assert sum(r["rejected"] for r in counts if r["table_name"] == "staging_songs") == \
        load["staging_songs"]["rejected_rows"]
    assert {r["reason"] for r in counts} <= {"malformed", "missing_required", "bad_value"}
