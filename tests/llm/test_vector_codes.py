"""Vector codes against a plain loop over rows made up for the test."""

import math

import numpy as np
import pytest
from playstar.llm.vector_codes import compress_vectors


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [nearest(c[p], book)[1] for c in cut]
            for e in range(len(book)):
                there = [c[p] for c, o in zip(cut, own) if o == e]
                if there:
                    book[e] = [math.floor(sum(x) / len(there)) for x in zip(*there)]
    found = [[nearest(part, book) for part, book in zip(c, books)] for c in cut]
    return [(i, [e for _, e in f], sum(d for d, _ in f)) for (i, _), f in zip(rows, found)], books


@pytest.mark.parametrize("n", [3, 300])
def test_codes_equal_a_plain_loop(spark, n):
    rng = np.random.default_rng(n)
    # Coarse values give ties and dimensions with few distinct values.
    vectors = [(i, [float(x) for x in np.round(rng.normal(size=16) * 0.3, 1).astype(np.float32)]) for i in range(n)]
    broken = [(-1, None), (-2, [None] + [0.0] * 15), (-3, [float("nan")] * 16), (-4, [float("inf")] * 16), (-5, [])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors + broken], "vec_id long, embedding array<float>, code string")
    got, books = compress_vectors(rows.repartition(5), parts=4, entries=8, rounds=3)
    want, plain_books = plain_codes(vectors, 4, 8, 3)
    assert sorted((r.vec_id, list(r.code), r.error) for r in got.collect()) == want
    assert books.tolist() == plain_books


def test_missing_ids_labels_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = spark.createDataFrame([(None, [1.0, 2.0], None), (1, [1.0, 2.0], 5), (1, [1.0, 2.0], 5), (2, [1e30, 0.0], 1)], schema)
    got, _ = compress_vectors(rows, keep=["label"], parts=2, entries=4)
    assert sorted((r.vec_id or 0, r.label or 0, r.error) for r in got.collect()) == [(0, 0, 0), (1, 5, 0), (1, 5, 0), (2, 1, 0)]
    none, books = compress_vectors(spark.createDataFrame([], schema), keep=["label"])
    assert none.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(rows, parts=3)
