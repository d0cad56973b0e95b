"""Hand-built rows with exact expected results for the builders and the
log loader. All names, ids and lines are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from playstar import schemas as S
from playstar.plans import star
from playstar.sources import json_records as J

SONG_ROWS = [
    # song_id, artist_id, artist_name, title, artist_location
    ("S1", "A1", "Ann", "Red", "Oslo"),
    ("S1", "A1", "Ann", "Red", "Oslo"),
    ("S2", "A1", "Ann", "Blue", None),
    ("S3", "A2", "Bo", "Gold", "Rome"),
    ("S4", "A2", "Bo", "Gold", "Rome"),
    ("S5", "A3", None, "Grey", None),
]

EVENT_ROWS = [
    # ts, page, userId, level, sessionId, artist, song
    (1541105830796, "NextSong", "1", "free", 10, "Ann", "Red"),
    (1541105830999, "NextSong", "1", "free", 10, "Ann", "Red"),
    (1541105890000, "NextSong", "1", "paid", 10, "Ann", "Blue"),
    (1546214400000, "NextSong", "2", "free", 20, "Bo", "Gold"),
    (1609632000000, "NextSong", "3", "free", 30, "ann", "Red"),
    (1541105950000, "NextSong", "3", "free", 31, None, "Grey"),
    (1541106010000, "Home", "4", "free", 40, "Ann", "Red"),
    (1541106070000, "Login", "", "free", 50, None, None),
]


@pytest.fixture()
def catalog(spark):
    rows = [(1, a, -10.75, 59.91, loc, name, s, t, 218.93179, 2001, f"song_data/{s}.json")
            for s, a, name, t, loc in SONG_ROWS]
    schema = ("num_songs long, artist_id string, artist_longitude double, artist_latitude double, "
              "artist_location string, artist_name string, song_id string, title string, duration double, "
              "year long, song_file string")
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def plays(spark):
    rows = [(artist, "Logged In", f"First{u}", "F", 0, f"Last{u}", 200.0, level, None, "PUT", page, None,
             sid, song, 200, ts, "UA", u, "log_data/2018/11/2018-11-01-events.json")
            for ts, page, u, level, sid, artist, song in EVENT_ROWS]
    return star.decoded_plays(spark.createDataFrame(rows, S.LISTEN_EVENTS_SCHEMA))


def test_songplays(plays, catalog):
    got = sorted(rows_of(star.build_songplays(plays, catalog).select("songplay_id", "start_time", "user_id", "level",
                                                              "song_id", "artist_id", "session_id")))
    assert got == [
        (0, dt.datetime(2018, 11, 1, 20, 57, 10), 1, "free", "S1", "A1", 10),
        (1, dt.datetime(2018, 11, 1, 20, 58, 10), 1, "paid", "S2", "A1", 10),
        (2, dt.datetime(2018, 12, 31, 0, 0), 2, "free", "S3", "A2", 20),
        (3, dt.datetime(2018, 12, 31, 0, 0), 2, "free", "S4", "A2", 20),
    ]


def test_dimensions(plays, catalog):
    assert len(rows_of(star.build_users(plays))) == 4
    assert len(rows_of(star.build_songs(catalog))) == 5
    assert len(rows_of(star.build_artists(catalog))) == 4
    time = sorted(rows_of(star.build_time(plays)))
    assert time == [
        (dt.datetime(2018, 11, 1, 20, 57, 10), 20, 1, 44, 11, 2018, 4),
        (dt.datetime(2018, 11, 1, 20, 58, 10), 20, 1, 44, 11, 2018, 4),
        (dt.datetime(2018, 11, 1, 20, 59, 10), 20, 1, 44, 11, 2018, 4),
        (dt.datetime(2018, 12, 31, 0, 0), 0, 31, 1, 12, 2018, 1),
        (dt.datetime(2021, 1, 3, 0, 0), 0, 3, 53, 1, 2021, 0),
    ]


def test_results_do_not_depend_on_partitioning_or_duplicates(plays, catalog):
    base = sorted(rows_of(star.build_songplays(plays, catalog)))
    doubled = plays.unionByName(plays).repartition(5)
    assert sorted(rows_of(star.build_songplays(doubled, catalog.unionByName(catalog).repartition(3)))) == base


def test_null_user_fails_the_fact_write(spark, catalog, scratch_dir):
    rows = [("Ann", "Logged In", None, None, 0, None, 1.0, "free", None, "PUT", "NextSong", None, 1, "Red", 200,
             1541105830796, "UA", "", "log_data/2018/11/2018-11-01-events.json")]
    plays = star.decoded_plays(spark.createDataFrame(rows, S.LISTEN_EVENTS_SCHEMA))
    with pytest.raises(Exception, match="NOT NULL"):
        star.build_songplays(plays, catalog).write.parquet(f"{scratch_dir}/fact")


LINES = [
    '{"sessionId":10,"ts":1541105830796,"userId":"39","length":218.93179,"registration":1540919166796.0}',
    '{"sessionId":10,"ts":1541105831796,"userId":""}',
    '{"sessionId":11,"ts":1541105832796,"userId":7,"extra":true}',
    '{"sessionId":12,"ts":1541105833796,"userId":"abc"}',
    '{"ts":1541105834796,"userId":8}',
    '{"sessionId":13,"ts":',
    '   ',
    '{"sessionId":"14","ts":"1541105835796","status":"OK"}',
    '{"sessionId":15,"ts":1541105836796,"length":"1.234565","itemInSession":3.5}',
    '{"sessionId":16,"ts":1541105837796,"length":"1.234565","status":"404"}',
    '{"sessionId":17,"ts":1541105838796,"itemInSession":3.0}',
    '{"sessionId":18,"ts":1.5411058e12}',
    '{"sessionId":19,"ts":1541105839796} trailing text',
]


def test_log_loader_edge_lines(spark):
    raw = spark.createDataFrame([("log_data/x.json", i + 1, line) for i, line in enumerate(LINES)],
                                "source_file string, line_no long, line string")
    mapping = J.FieldMapping.by_name(S.STAGING_EVENTS)
    parsed = J.parse_log_lines(raw, mapping).select("line_no", "userId", "length", "registration", "status",
                                                    J.STATUS, J.REASON)
    got = {r["line_no"]: r for r in parsed.collect()}
    assert got[1][J.STATUS] == "loaded" and got[1]["userId"] == 39
    assert float(got[1]["length"]) == 218.93179 and float(got[1]["registration"]) == 1540919166796.0
    assert got[2][J.STATUS] == "loaded" and got[2]["userId"] is None
    assert got[3][J.STATUS] == "loaded" and got[3]["userId"] == 7
    assert (got[4][J.STATUS], got[4][J.REASON]) == ("rejected", "bad_value")
    assert (got[5][J.STATUS], got[5][J.REASON]) == ("rejected", "missing_required")
    assert (got[6][J.STATUS], got[6][J.REASON]) == ("rejected", "malformed")
    assert got[7][J.STATUS] == "skipped"
    assert (got[8][J.STATUS], got[8][J.REASON]) == ("rejected", "bad_value")
    assert (got[9][J.STATUS], got[9][J.REASON]) == ("rejected", "bad_value")
    assert got[10][J.STATUS] == "loaded" and float(got[10]["length"]) == 1.23457 and got[10]["status"] == 404
    assert (got[11][J.STATUS], got[11][J.REASON]) == ("rejected", "bad_value")
    assert (got[12][J.STATUS], got[12][J.REASON]) == ("rejected", "bad_value")
    assert (got[13][J.STATUS], got[13][J.REASON]) == ("rejected", "malformed")


def test_plan_reads_only_needed_columns_and_pushes_the_page_filter(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from playstar import jobs

    plan = jobs.songplays_rows(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    assert "userAgent" in plan and "registration" in plan and "auth" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    users = jobs.build_users(spark, folder)
    assert not users.filter(F.col("user_id").isNull()).take(1)
