from helpers import assert_same_rows, rows_of
from playstar.plans import corrections, star
from playstar.session import new_run_id
from playstar.sources import tables as src
from playstar.sources.store import TableStore
from pyspark.sql import functions as F


def test_tables_follow_the_corrected_catalog(spark, small_dir):
    plays = star.decoded_plays(src.listen_events(spark, small_dir))
    catalog = star.type_catalog_rows(src.song_catalog(spark, small_dir))
    kind = F.crc32("song_id") % 4
    old = catalog.where(kind != 0).withColumn("title", F.when(kind == 1, F.concat("title", F.lit("!"))).otherwise(F.col("title")))
    new = catalog.where(kind != 2)
    store = TableStore(spark, f"corrections_test_{new_run_id().replace('-', '_')}")
    corrections.store_for_corrections(store, plays, old)
    before = {r[1:]: r[0] for r in rows_of(store.read("songplays"))}
    counts = {r[0]: r[1:] for r in rows_of(corrections.apply_catalog_corrections(store, plays, new))}
    after = {r[1:]: r[0] for r in rows_of(store.read("songplays"))}
    assert_same_rows(list(after), [r[1:] for r in rows_of(star.build_songplays(plays, new))])
    assert_same_rows(rows_of(store.read("songs")), rows_of(star.build_songs(new)))
    assert_same_rows(rows_of(store.read("artists")), rows_of(star.build_artists(new)))
    added, removed = after.keys() - before.keys(), before.keys() - after.keys()
    assert added and removed and counts["songplays"] == (len(added), len(removed), len(after))
    assert all(after[r] == before[r] for r in after.keys() & before.keys())
    assert min(after[r] for r in added) > max(before.values()) and len(set(after.values())) == len(after)
    stored = store.stored("songs") + store.stored("artists")
    again = rows_of(corrections.apply_catalog_corrections(store, plays, new))
    assert store.stored("songs") + store.stored("artists") == stored  # what is right already isn't written again
    assert all(r[1:3] == (0, 0) for r in again) and {r[1:]: r[0] for r in rows_of(store.read("songplays"))} == after


def test_from_and_to_an_empty_catalog(spark, small_dir):
    plays = star.decoded_plays(src.listen_events(spark, small_dir))
    catalog = star.type_catalog_rows(src.song_catalog(spark, small_dir))
    store = TableStore(spark, f"corrections_test_{new_run_id().replace('-', '_')}")
    corrections.store_for_corrections(store, plays, catalog.limit(0))
    corrections.apply_catalog_corrections(store, plays, catalog)
    filled = [r[1:] for r in rows_of(store.read("songplays"))]
    assert_same_rows(filled, [r[1:] for r in rows_of(star.build_songplays(plays, catalog))])
    emptied = rows_of(corrections.apply_catalog_corrections(store, plays, catalog.limit(0)))
    assert emptied[0] == ("songplays", 0, len(filled), 0) and store.read("songplays").count() == 0
