import numpy as np
from playstar.plans import ml


def _factors(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")


def test_best_items_are_the_highest_products_of_all(spark, monkeypatch):
    rng = np.random.default_rng(7)
    users, items = rng.random((60, 4)), rng.random((300, 4)) * np.geomspace(1, 0.001, 300)[:, None]
    users[5] = 0
    users[6], items[:, 3] = (0, 0, 0, 1), 0
    items[200:215, 3] = 0.01 * np.arange(1, 16)  # only short items suit user 6
    scored = []

    def counted(*args, best=ml._best_in_blocks):
        scored.append(best(*args))
        return scored[-1]

    monkeypatch.setattr(ml, "_best_in_blocks", counted)
    found = {r.user_id: r.best for r in ml.best_items(_factors(spark, users), _factors(spark, items), 10, size=64).collect()}
    products = users @ items.T
    assert found.keys() == set(range(60))
    for user, best in found.items():
        assert len({r.item for r in best}) == 10
        np.testing.assert_allclose([-r.minus for r in best], np.sort(products[user])[::-1][:10], rtol=1e-5)
        np.testing.assert_allclose([-r.minus for r in best], products[user, [r.item for r in best]], rtol=1e-5)
    again = {r.user_id for r in scored[1].select("user_id").distinct().collect()}
    assert 6 in again and len(again) < 30  # the others need no short items


def test_best_items_of_fewer_than_asked(spark):
    found = ml.best_items(_factors(spark, np.eye(3)), _factors(spark, np.eye(3)), 10, size=4).collect()
    assert [len(r.best) for r in found] == [3, 3, 3] and all(r.best[0].item == r.user_id for r in found)
