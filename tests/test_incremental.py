"""Incremental loads: daily appends against a per-batch statement, restart
equals one run, users merged day by day, backfills in any order."""

import os

import pytest

from helpers import assert_same_rows, duck, duck_rows, rows_of
from playstar import jobs
from playstar.plans import incremental, star
from playstar.session import new_run_id
from playstar.sources import tables as src

DAILY_SQL = f"""
WITH {star.TYPED_EVENTS_SQL},
b AS (
  SELECT DISTINCT CAST(regexp_extract(p.log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS batch_date,
         make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level,
         c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM typed_plays p JOIN song_catalog c ON p.artist = c.artist_name AND p.song = c.title
)
SELECT CAST(row_number() OVER (ORDER BY batch_date, start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
       song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
       user_agent NULLS FIRST) - 1 AS BIGINT), start_time, user_id, level, song_id, artist_id, session_id,
       location, user_agent, batch_date
FROM b
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _plays(spark, folder):
    return star.type_log_rows(star.plays_of(src.listen_events(spark, folder)), keep=("log_file",))


def test_pending_days_meet_the_catalog_together(spark, small_dir, monkeypatch):
    matched, match_catalog = [], star.match_catalog
    monkeypatch.setattr(star, "match_catalog", lambda *a: matched.append(1) or match_catalog(*a))
    assert jobs.append_daily_batches(spark, small_dir).select("batch_date").distinct().count() > 1
    assert len(matched) == 1


def test_daily_batches_stopped_and_resumed_match_sql(spark, folder, scratch_dir):
    plays, catalog, path = _plays(spark, folder), src.song_catalog(spark, folder), f"{scratch_dir}/daily"
    incremental.append_daily_batches(plays, catalog, path, stop_after=4)
    incremental.append_daily_batches(plays, catalog, path, stop_after=1)
    got = rows_of(jobs.append_daily_batches(spark, folder, path))
    assert_same_rows(got, duck_rows(duck(folder, ["listen_events", "song_catalog"]), DAILY_SQL))
    # running once more changes nothing
    assert_same_rows(rows_of(jobs.append_daily_batches(spark, folder, path)), got)


def test_user_merge_continues_from_the_stored_table(spark, folder):
    database = f"t_days_{new_run_id().replace('-', '_')}"
    one = rows_of(jobs.upsert_users_current(spark, folder, database))
    # merging everything again changes nothing
    assert_same_rows(rows_of(jobs.upsert_users_current(spark, folder, database)), one)
    want = duck_rows(duck(folder, ["listen_events"]), f"""
        WITH {star.TYPED_EVENTS_SQL}
        SELECT userId, m.f, m.n, m.g, m.l, make_timestamp(m.t * 1000)
        FROM (SELECT userId, MAX({{'t': ts, 'l': level, 'f': firstName, 'n': lastName, 'g': gender}}) AS m
              FROM typed_plays WHERE userId IS NOT NULL GROUP BY userId)""")
    assert_same_rows(one, want)


def test_backfill_any_order_any_times(spark, folder, scratch_dir):
    staged = incremental.staged_by_file_date(src.listen_events(spark, folder))
    days = sorted(r[0] for r in staged.select("file_date").distinct().collect())
    path = f"{scratch_dir}/staged"
    for day in [*reversed(days[:5]), *days[:2]]:
        incremental.backfill_staging_day(staged, path, day)
    jobs.backfill_staging_day(spark, folder, path)
    got = rows_of(spark.read.parquet(path).select(*staged.columns))
    assert_same_rows(got, rows_of(staged))


def test_month_partitions_hold_the_fact(spark, folder, scratch_dir):
    fact = jobs.build_songplays(spark, folder)
    counts = rows_of(incremental.write_songplays_by_month(fact, f"{scratch_dir}/by_month"))
    stored = spark.read.parquet(f"{scratch_dir}/by_month").select(*fact.columns)
    assert_same_rows(rows_of(stored), rows_of(fact))
    assert sum(c[2] for c in counts) == len(rows_of(fact))
