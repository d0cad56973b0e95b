"""PageRank against a NumPy power iteration, sketch answers within their
stated errors, heavy hitters, the sample's laws, and the models' held-out
quality."""

import os

import numpy as np
import pytest

from helpers import rows_of
from playstar import jobs
from playstar import schemas as S
from playstar.plans import events, graph
from playstar.session import cut_lineage_in_buckets


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _numpy_pagerank(edges, d=0.85, iters=2000):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges}, key=repr)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - d) / n + d * (dangling / n + w.T @ share)
    return {nodes[i]: r[i] for i in range(n)}


def test_pagerank_small_graph_with_nulls_and_dangling(spark):
    # made-up transitions: a self-loop, a null artist, a node without out-edges
    rows = [("a", "x", "b", "y", 3), ("b", "y", "a", "x", 1), ("a", "x", "a", "x", 2),
            (None, "z", "a", "x", 1), ("b", "y", "c", None, 4), ("a", "x", None, "z", 1)]
    edges = spark.createDataFrame(rows, "from_artist string, from_song string, to_artist string, "
                                        "to_song string, transitions long")
    got = {(r["artist"], r["song"]): r["rank"] for r in graph.pagerank(edges, ["artist", "song"], "transitions")
           .collect()}
    want = _numpy_pagerank([((a, s), (b, t), w) for a, s, b, t, w in rows])
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_fails_if_ranks_still_change(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 2), ("c", "b", 1)],
                                  "from_song string, to_song string, transitions long")
    with pytest.raises(RuntimeError, match="after 3 iterations"):
        graph.pagerank(edges, ["song"], "transitions", max_iter=3)


def test_tables_in_equal_buckets_join_without_a_shuffle(spark):
    ranks = cut_lineage_in_buckets(spark.range(100).withColumnRenamed("id", "node"), "node", 4)
    edges = cut_lineage_in_buckets(spark.range(50, 150).withColumnRenamed("id", "src"), "src", 4)
    joined = ranks.hint("shuffle_hash").join(edges, ranks["node"] == edges["src"])
    assert joined.count() == 50
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_plays_are_told_apart_by_columns_that_are_not_kept(spark):
    # made-up plays: the second repeats the first, the third has its name in another column
    play = dict.fromkeys(S.LOG_COLUMNS) | {"page": "NextSong", "sessionId": 1, "ts": 5, "song": "x"}
    rows = [play | {"firstName": "Ann"}, play | {"firstName": "Ann"}, play | {"lastName": "Ann"}]
    log = spark.createDataFrame(rows, S.LISTEN_EVENTS_SCHEMA)
    plays = events.unique_plays_with(log, "sessionId", "ts", "song")
    assert rows_of(plays) == [(1, 5, "x")] * 2
    text = plays._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in text.splitlines() if "hashpartitioning" in line and "userAgent" in line]


def test_pagerank_over_transitions(spark, folder):
    edges = rows_of(jobs.next_song_transitions(spark, folder))
    want = _numpy_pagerank([((a, s), (b, t), w) for a, s, b, t, w in edges], iters=400)
    got = {(r[0], r[1]): r[2] for r in rows_of(jobs.song_transition_pagerank(spark, folder))}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8


def test_distinct_listener_estimates(spark, folder):
    exact = {}
    for r in jobs.songplays_rows(spark, folder).collect():
        exact.setdefault(r["song_id"], set()).add(r["user_id"])
    est = {r["song_id"]: r["listeners"] for r in jobs.approx_distinct_listeners_per_song(spark, folder).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.02


def test_daily_unique_estimates(spark, folder):
    ev = spark.read.parquet(os.path.join(folder, "listen_events.parquet")).where("userId != ''")
    from pyspark.sql import functions as F

    exact = {r[0]: r[1] for r in ev.groupBy(F.to_date(F.timestamp_millis("ts"))).agg(
        F.count_distinct("userId")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_daily_unique_users(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_session_quantiles_rank_error(spark, folder):
    durations = sorted((r["end_ts"] - r["start_ts"]) / 1000 for r in jobs.session_summary(spark, folder).collect())
    n = len(durations)
    row = jobs.approx_session_duration_quantiles(spark, folder).first()
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        ranks = [i + 1 for i, d in enumerate(durations) if d == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, folder):
    plays = spark.read.parquet(os.path.join(folder, "listen_events.parquet")).where(
        "page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL")
    counts = {(r[0], r[1]): r[2] for r in plays.groupBy("artist", "song").count().collect()}
    n = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_hitter_songs(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_sample_laws(spark, folder):
    a = rows_of(jobs.sample_plays_by_level(spark, folder))
    b = rows_of(jobs.sample_plays_by_level(spark, folder))
    assert a == b
    plays = spark.read.parquet(os.path.join(folder, "listen_events.parquet")).where("page = 'NextSong'")
    unique = plays.drop("log_file").distinct()
    for level, p in (("free", 0.05), ("paid", 0.01)):
        n = unique.where(f"level = '{level}'").count()
        k = sum(1 for r in a if r[7] == level)
        assert abs(k - n * p) <= 5 * (n * p * (1 - p)) ** 0.5
    assert all(r[10] == "NextSong" for r in a)


def _auc(rows, col):
    held = [(r["label"], r[col]) for r in rows if r["user_id"] % 5 == 0]
    pos = [s for lab, s in held if lab == 1]
    neg = [s for lab, s in held if lab == 0]
    return sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))


def test_models_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert _auc(jobs.churn_prediction(spark, folder).collect(), "churn_probability") >= 0.70
    assert _auc(jobs.upgrade_propensity(spark, folder).collect(), "upgrade_probability") >= 0.65
