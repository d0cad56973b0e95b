"""Erasing users, songs that arrive after their plays, tracing rows to log
lines, and versions of users, each against a plain recomputation."""

import os
from collections import defaultdict

import pytest
from helpers import assert_same_rows, rows_of
from playstar import schemas as S
from playstar.functions.timefns import millis_to_second
from playstar.plans import erasure, etl, new_songs, provenance, star, user_versions
from playstar.session import new_run_id
from playstar.sources import json_records as J
from playstar.sources import tables as src
from playstar.sources.store import TableStore
from pyspark.sql import functions as F


def new_store(spark):
    return TableStore(spark, f"t_change_{new_run_id().replace('-', '_')}")


def data_files(store, name=""):
    root = store.root.removeprefix("file:")
    return {os.path.join(d, f) for d, _, files in os.walk(os.path.join(root, name)) for f in files if f.startswith("part-")}


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return star.type_log_rows(src.listen_events(spark, small_dir)).cache()


def star_rows(events, catalog):
    plays = star.plays_of(events)
    return {"songplays": star.build_songplays(plays, catalog), "users": star.build_users(plays), "time": star.build_time(plays)}


def test_cancelled_users_leave_no_row_and_no_file(spark, small_dir, events):
    catalog = src.song_catalog(spark, small_dir)
    store = new_store(spark)
    erasure.store_in_parts(store, {"staging_events": events, **star_rows(events, catalog)})
    cancelled = [r[0] for r in events.where("page = 'Cancellation Confirmation' and userId is not null").select("userId").distinct().collect()]
    assert cancelled
    before = {n: store.read(n).count() for n in (*erasure.USER_COLUMNS, "time")}
    files = data_files(store)
    counts = {r.table_name: r for r in erasure.erase_cancelled_users(store).collect()}
    others = events.where(F.col("userId").isNull() | ~F.col("userId").isin(cancelled))
    want = {"staging_events": others, **star_rows(others, catalog)}
    for name, rows in want.items():
        drop = 1 if name == "songplays" else 0
        assert_same_rows([r[drop:] for r in rows_of(store.read(name))], [r[drop:] for r in rows_of(rows)])
        assert (counts[name].rows_before, counts[name].rows_removed) == (before[name], before[name] - rows.count())
    assert files & data_files(store)  # parts without these users keep their files
    for name, column in erasure.USER_COLUMNS.items():
        stored = [p for p in data_files(store) if f"/{name}__" in p]
        assert spark.read.parquet(*stored).where(F.col(column).isin(cancelled)).count() == 0
    assert not any("to_erase" in p for p in data_files(store))
    files = data_files(store)
    assert {r.rows_removed for r in erasure.erase_cancelled_users(store).collect()} == {0}
    assert data_files(store) == files


def test_erasure_goes_on_after_a_stop(spark, small_dir, events, monkeypatch):
    store = new_store(spark)
    erasure.store_in_parts(store, {"staging_events": events, **star_rows(events, src.song_catalog(spark, small_dir))})
    erase = erasure._erase

    def stop(store, name, gone, key):
        if name == "songplays":
            raise RuntimeError("stopped for the test")
        return erase(store, name, gone, key)

    monkeypatch.setattr(erasure, "_erase", stop)
    with pytest.raises(RuntimeError):
        erasure.erase_cancelled_users(store)
    monkeypatch.setattr(erasure, "_erase", erase)
    erasure.erase_cancelled_users(store)
    cancelled = events.where("page = 'Cancellation Confirmation'").select(F.col("userId").alias("user_id"))
    for name in ("songplays", "users"):
        assert store.read(name).join(cancelled, "user_id", "left_semi").count() == 0


def test_songs_that_arrive_after_their_plays(spark, data_dir):
    plays = star.decoded_plays(src.listen_events(spark, data_dir))
    catalog = star.type_catalog_rows(src.song_catalog(spark, data_dir))
    first = F.crc32("song_id") % 3 == 0
    store = new_store(spark)
    store.create_tables([S.STAGING_SONGS, S.SONGPLAYS])
    new_songs.add_plays_of_new_songs(store, plays, catalog.where(first))
    early = rows_of(store.read("songplays"))
    assert_same_rows(early, rows_of(star.build_songplays(plays, catalog.where(first))))
    added = rows_of(new_songs.add_plays_of_new_songs(store, plays, catalog.where(~first)))
    assert [r[0] for r in sorted(added)] == list(range(len(early), len(early) + len(added)))
    assert sorted(added, key=lambda r: [(x is not None, x) for x in r[1:]]) == sorted(added)
    stored = rows_of(store.read("songplays"))
    assert_same_rows(stored, early + added)
    assert_same_rows([r[1:] for r in stored], [r[1:] for r in rows_of(star.build_songplays(plays, catalog))])
    assert new_songs.add_plays_of_new_songs(store, plays, catalog).count() == 0


def test_lines_of_each_fact_row(spark, data_dir):
    raw, paths, files = src.raw_log_lines(spark, data_dir), src.json_paths(spark, data_dir), src.song_files(spark, data_dir)
    store = new_store(spark)
    etl.run_etl(store, raw, paths, files)
    ids = {r[1:]: r[0] for r in rows_of(store.read("songplays"))}
    songs = defaultdict(set)
    for r in store.read("staging_songs").collect():
        songs[r.artist_name, r.title].add((r.song_id, r.artist_id))
    want = set()
    # Lines typed by the loader, matched here by hand.
    lines = J.parse_log_lines(raw, J.json_path_mapping(paths)).where("page = 'NextSong'")
    for r in J.loaded_rows(lines, S.STAGING_EVENTS, "source_file", "line_no").withColumn("at", millis_to_second("ts")).collect():
        for song_id, artist_id in songs.get((r.artist, r.song), ()):
            want.add((ids[r.at, r.userId, r.level, song_id, artist_id, r.sessionId, r.location, r.userAgent], r.source_file, r.line_no))
    got = rows_of(provenance.trace_songplays_to_lines(raw, paths, files))
    assert len(got) == len(set(got)) and set(got) == want and {r[0] for r in got} == set(ids.values())


@pytest.mark.parametrize("partitions", [None, "23"])
def test_every_play_has_its_users_attributes_of_that_time(spark, small_dir, events, partitions):
    fact = star.build_songplays(star.plays_of(events), src.song_catalog(spark, small_dir))
    latest = defaultdict(dict)

    def order(values):
        return [(v is not None, v) for v in values]

    for r in events.where("userId is not null").withColumn("at", millis_to_second("ts")).collect():
        row = (r.ts, r.itemInSession, r.firstName, r.lastName, r.gender, r.level)
        if r.at not in latest[r.userId] or order(row) > order(latest[r.userId][r.at]):
            latest[r.userId][r.at] = row
    want = []
    for play in fact.collect():
        versions = []
        for at, row in sorted(latest[play.user_id].items()):
            if not versions or versions[-1][1] != row[2:]:
                versions.append((at, row[2:]))
        place = max(i for i, v in enumerate(versions) if v[0] <= play.start_time)
        end = versions[place + 1][0] if place + 1 < len(versions) else None
        want.append((play.songplay_id, play.user_id, play.start_time, versions[place][0], end, *versions[place][1]))
    if partitions:
        spark.conf.set("playstar.range.partitions", partitions)
    got = rows_of(user_versions.plays_with_versions(fact, user_versions.user_versions(events)))
    spark.conf.unset("playstar.range.partitions")
    assert_same_rows(got, want)
