"""Streaming jobs compared with their batch counterparts, and restarts
from a checkpoint compared with one uninterrupted run."""

import os

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, duck, duck_rows, rows_of
from playstar import jobs, schemas
from playstar.streaming import queries as streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_stream_songplays_equals_batch_fact(spark, folder):
    want = rows_of(jobs.songplays_rows(spark, folder))
    assert_same_rows(rows_of(jobs.stream_songplays(spark, folder)), want)


def _first_in_table_order(folder):
    rows = pq.read_table(os.path.join(folder, "listen_events.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        key = tuple(r[c] for c in schemas.LOG_COLUMNS)
        if key not in seen:
            seen.add(key)
            out.append(key + (r["log_file"],))
    return out


def test_stream_dedup_keeps_first_arrival(spark, folder):
    got = rows_of(jobs.stream_dedup_events(spark, folder))
    assert_same_rows(got, [tuple(x) for x in _first_in_table_order(folder)])


def test_stream_windows_match_sql(spark, folder):
    con = duck(folder, ["listen_events"])
    want = duck_rows(con, """
        SELECT time_bucket(INTERVAL 10 MINUTE, make_timestamp(ts * 1000)) AS s,
               time_bucket(INTERVAL 10 MINUTE, make_timestamp(ts * 1000)) + INTERVAL 10 MINUTE AS e,
               COUNT(*), COUNT(*) FILTER (WHERE level = 'paid')
        FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2""")
    assert_same_rows(rows_of(jobs.stream_plays_per_window(spark, folder)), want)
    want = duck_rows(con, """
        SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(ts * 1000)) AS s,
               time_bucket(INTERVAL 1 HOUR, make_timestamp(ts * 1000)) + INTERVAL 1 HOUR, COUNT(*)
        FROM listen_events WHERE status = 404 GROUP BY 1, 2""")
    assert_same_rows(rows_of(jobs.stream_error_counts_hourly(spark, folder)), want)


def test_stream_trending_matches_sql(spark, folder):
    want = duck_rows(duck(folder, ["listen_events"]), """
        WITH c AS (SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(ts * 1000)) AS s, artist, song, COUNT(*) AS n
                   FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
                   GROUP BY 1, 2, 3),
        r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY n DESC, artist, song) AS k FROM c)
        SELECT s, CAST(k AS INTEGER), artist, song, n FROM r WHERE k <= 3""")
    assert_same_rows(rows_of(jobs.stream_trending_songs_hourly(spark, folder)), want)


def test_stream_user_level_matches_sql(spark, folder):
    want = duck_rows(duck(folder, ["listen_events"]), """
        SELECT CAST(userId AS INTEGER), arg_max(level, {'t': ts, 'l': level}), MAX(ts), COUNT(*)
        FROM listen_events WHERE userId != '' AND regexp_full_match(userId, '-?[0-9]+') GROUP BY 1""")
    assert_same_rows(rows_of(jobs.stream_user_level_state(spark, folder)), want)


def test_stream_sessions_equal_batch_sessions(spark, folder):
    batch = rows_of(jobs.sessionize_by_gap(spark, folder))
    want = [r[:-1] for r in batch]
    assert_same_rows(rows_of(jobs.stream_sessions_by_gap(spark, folder)), want)


def test_jobs_go_on_where_they_stopped(spark, scratch_dir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = f"{scratch_dir}/input"
    spark.read.parquet(f"{source}/song_catalog.parquet").write.parquet(f"{folder}/song_catalog.parquet")
    events = spark.read.parquet(f"{source}/listen_events.parquet")
    half = sorted(r[0] for r in events.select("log_file").distinct().collect())[15]
    continued = [jobs.stream_songplays, jobs.stream_user_level_state, jobs.stream_plays_per_window,
                 jobs.stream_sessions_by_gap]
    for arrived in (events.log_file <= half, events.log_file > half):
        events.where(arrived).coalesce(1).write.mode("append").parquet(f"{folder}/listen_events.parquet")
        got = {job: rows_of(job(spark, folder, f"{scratch_dir}/{job.__name__}")) for job in continued}
    for job, rows in got.items():
        assert_same_rows(rows, rows_of(job(spark, source)))


class _FakeState:
    """Stands in for Spark's GroupState in a direct call of the updater."""

    def __init__(self, value=None, watermark=0):
        self.value, self.watermark, self.timeout = value, watermark, None
        self.hasTimedOut = False

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, ts):
        self.timeout = ts


def test_session_state_merges_and_marks_removed():
    import pandas as pd

    update = streams._session_updater(1000)
    state = _FakeState()
    first = pd.concat(list(update((7,), [pd.DataFrame({"ts": [0, 500, 3000], "is_play": [True, False, True]})],
                                  state)))
    assert sorted(first[["session_start", "session_end", "events", "plays"]].values.tolist()) == [
        [0, 500, 2, 1], [3000, 3000, 1, 1]]
    # a late event at 1400 is within 1000 of both sessions: they become one
    second = pd.concat(list(update((7,), [pd.DataFrame({"ts": [1400, 2200], "is_play": [False, True]})], state)))
    live = second[~second["removed"]][["session_start", "session_end", "events", "plays"]].values.tolist()
    assert live == [[0, 3000, 5, 3]]
    assert second[second["removed"]]["session_start"].tolist() == [3000]
    assert state.timeout == 4000
