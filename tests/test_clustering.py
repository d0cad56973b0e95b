from helpers import rows_of
from playstar import jobs
from playstar.plans import clustering
from playstar.sources.store import TableStore


def test_users_and_days_are_found_in_few_parts(spark, data_dir):
    fact = jobs.build_songplays(spark, data_dir)
    store = TableStore(spark, "clustering_test")
    clustering.store_clustered(store, fact)
    rows = rows_of(fact)
    stored = store.read(clustering.TABLE)
    assert sorted(map(str, rows_of(stored.drop("part")))) == sorted(map(str, rows))
    sizes = [r["count"] for r in stored.groupBy("part").count().collect()]
    assert len(sizes) == min(64, len(rows)) and max(sizes) <= 2 * len(rows) / len(sizes)

    costs = clustering.lookup_costs(store).collect()
    assert {c.value for c in costs if c.looked_up_by == "user"} == {str(r[2]) for r in rows}
    assert {c.value for c in costs if c.looked_up_by == "day"} == {str(r[1].date()) for r in rows}
    assert all(c.parts_total == len(sizes) and c.parts_read >= 1 for c in costs)
    if max(c.rows_found for c in costs) <= len(rows) / 10:
        assert max(c.parts_read for c in costs) < 32

    user, day = rows[0][2], rows[0][1].date()
    assert sorted(map(str, rows_of(clustering.plays_of_user(store, user)))) == sorted(str(r) for r in rows if r[2] == user)
    assert sorted(map(str, rows_of(clustering.plays_of_day(store, day)))) == sorted(str(r) for r in rows if r[1].date() == day)


def test_empty_fact(spark, small_dir):
    store = TableStore(spark, "clustering_test_empty")
    clustering.store_clustered(store, jobs.build_songplays(spark, small_dir).limit(0))
    assert clustering.lookup_costs(store).count() == 0
