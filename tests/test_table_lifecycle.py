"""Creating, dropping, resetting and inserting into the stored tables, and
the two rerun modes of the whole job."""

import os

from helpers import rows_of
from playstar import schemas as S
from playstar.plans import etl
from playstar.session import new_run_id
from playstar.sources import tables as src
from playstar.sources.store import TableStore


def _store(spark):
    return TableStore(spark, f"t_life_{new_run_id().replace('-', '_')}")


def test_reset_creates_empty_tables_with_declared_schemas(spark):
    store = _store(spark)
    counts = {r[0]: r[1] for r in etl.reset_tables(store).collect()}
    assert counts == {t.name: 0 for t in S.ALL_TABLES}
    for spec in S.ALL_TABLES:
        assert [(f.name, f.dataType) for f in store.read(spec.name).schema.fields] == [
            (f.name, f.dataType) for f in spec.schema.fields]
    assert store.create_tables(S.ALL_TABLES) == []


def test_insert_is_positional_and_appends(spark):
    store = _store(spark)
    store.create_tables([S.USERS])
    rows = spark.createDataFrame([(1, "A", "B", "F", "free")], "a int, b string, c string, d string, e string")
    store.insert(S.USERS, rows)
    store.insert(S.USERS, rows)
    assert rows_of(store.read("users")) == [(1, "A", "B", "F", "free")] * 2


def test_overwrite_reruns_are_stable_and_append_reruns_double(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw, paths, songs = src.raw_log_lines(spark, folder), src.json_paths(spark, folder), src.song_files(spark, folder)
    store = _store(spark)
    first = {r[0]: r[1] for r in etl.run_etl(store, raw, paths, songs).collect()}
    second = {r[0]: r[1] for r in etl.run_etl(store, raw, paths, songs).collect()}
    assert first == second
    appended = {r[0]: r[1] for r in etl.run_etl(store, raw, paths, songs, mode="append").collect()}
    for name in ("songplays", "users", "songs", "artists", "time"):
        assert appended[name] == 2 * first[name]
    ids = [r[0] for r in store.read("songplays").select("songplay_id").collect()]
    assert sorted(ids) == list(range(2 * first["songplays"]))
