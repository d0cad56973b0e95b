"""The load job run day by day: equal to one whole run, also after a stop
between any two tables."""

from itertools import count

import pytest
from helpers import assert_same_rows, rows_of
from playstar import schemas as S
from playstar.plans import daily, etl
from playstar.session import new_run_id
from playstar.sources import tables as src
from playstar.sources.store import TableStore
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F


def new_store(spark):
    return TableStore(spark, f"t_daily_{new_run_id().replace('-', '_')}")


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    # Three days keep the test short.
    lines = src.raw_log_lines(spark, data_dir).where(F.col("source_file").rlike("2018-11-(14|15|16)"))
    return lines, src.json_paths(spark, data_dir), src.song_files(spark, data_dir)


@pytest.fixture(scope="module")
def whole(spark, inputs):
    store = new_store(spark)
    etl.run_etl(store, *inputs)
    return {n: rows_of(store.read(n)) for n in (*etl.ALL_NAMES, etl.EVENTS_QUARANTINE, etl.SONGS_QUARANTINE)}


def check(store, whole, added):
    for name, rows in whole.items():
        drop = 1 if name == "songplays" else 0
        assert_same_rows([r[drop:] for r in rows_of(store.read(name))], [r[drop:] for r in rows])
    for name in etl.ALL_NAMES:
        assert sum(r.rows_added for r in added if r.table_name == name) == len(whole[name])
    ids = sorted(r[0] for r in rows_of(store.read("songplays")))
    assert ids == list(range(len(ids)))


def test_stored_rows_are_found_without_a_broadcast(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, None), (3, None)], "user_id int, level string")
    stored = spark.createDataFrame([(1, None), (2, "b")], "user_id int, level string")
    new = daily.not_stored(rows, stored)
    assert_same_rows(rows_of(new), [(2, "a"), (3, None)])
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()


def test_days_add_up_to_one_whole_run(spark, inputs, whole):
    store = new_store(spark)
    added = daily.run_etl_daily(store, *inputs).collect()
    assert len(added) == 3 * len(S.ALL_TABLES)
    check(store, whole, added)
    again = daily.run_etl_daily(TableStore(spark, store.database), *inputs).collect()
    assert sorted(again) == sorted(added)


@pytest.mark.parametrize("write", [2, 4, 7, 8, 10, 14])
def test_restart_after_a_stop(spark, inputs, whole, monkeypatch, write):
    """The first day makes eight writes, its record last; later days make six."""
    store = new_store(spark)
    insert, writes = DataFrameWriter.insertInto, count(1)

    def stop(self, table, overwrite=None):
        if next(writes) >= write:
            raise RuntimeError("stopped for the test")
        insert(self, table, overwrite)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "insertInto", stop)
        with pytest.raises(RuntimeError):
            daily.run_etl_daily(store, *inputs)
    record = store.read(etl.LOADED_DAYS).collect()
    for name in etl.ALL_NAMES:  # readers see complete days only
        assert store.read(name).count() == sum(r.rows_added for r in record if r.table_name == name)
    restarted = TableStore(spark, store.database)
    check(restarted, whole, daily.run_etl_daily(restarted, *inputs).collect())


def test_tables_of_another_load_are_left_alone(spark, inputs):
    store = new_store(spark)
    etl.populate_star(store, spark.createDataFrame([], S.STAGING_EVENTS.schema), spark.createDataFrame([], S.STAGING_SONGS.schema))
    daily.prepare(store)  # empty tables may go
    etl.reset_tables(store)
    store.insert(S.USERS, spark.createDataFrame([(1, "A", "B", "F", "free")], S.USERS.schema))
    with pytest.raises(ValueError):
        daily.prepare(store)
