"""Songs playing at once, against a count of every millisecond of plays made
up for the test."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from helpers import rows_of
from playstar.plans.concurrency import peak_concurrent_streams_hourly, shared_account_time
from playstar.schemas import LISTEN_EVENTS_SCHEMA

HOUR = 3_600_000


def made_up_plays():
    rng = random.Random(5)
    plays = []
    for i in range(120):
        start = 50 * HOUR + rng.choice([-40, -1, 0, 7, HOUR - 20, HOUR, 2 * HOUR - 3]) + rng.randrange(30)
        length = rng.choice([None, 0.0, 0.0004, 0.001, 0.0123456, 0.05, 0.05, 0.031999996])
        plays.append((start, length, rng.choice(["1", "2", "-3", "", "x"]), rng.randrange(4), "NextSong"))
    plays.append((53 * HOUR - 5, 2 * HOUR / 1000 + 0.01, "7", 1, "NextSong"))  # touches four hours
    plays.append((50 * HOUR, 9.0, "1", 9, "Home"))
    return plays + plays[:20]


def frame(spark, plays):
    rows = []
    for i, (ts, length, user, session, page) in enumerate(plays):
        row = dict.fromkeys(LISTEN_EVENTS_SCHEMA.names) | {
            "ts": ts, "length": length, "userId": user, "sessionId": session, "page": page, "log_file": f"f{i}"}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, LISTEN_EVENTS_SCHEMA)


def runs(plays):
    for ts, length, user, session, page in set(plays):
        ms = int(int(length * 100_000 + 0.5) // 100) if length else 0
        if page == "NextSong" and ms:
            yield ts, ms, user, session


def test_peak_of_each_hour(spark):
    plays = made_up_plays()
    playing, started = Counter(), Counter()
    for ts, ms, _, _ in runs(plays):
        started[ts // HOUR] += 1
        playing.update(range(ts, ts + ms))
    want = {}
    for t in sorted(playing):
        if playing[t] > want.get(t // HOUR, (0, 0))[0]:
            want[t // HOUR] = (playing[t], t)
    rows = rows_of(peak_concurrent_streams_hourly(frame(spark, plays)))
    got = {(hour - datetime(1970, 1, 1)) // timedelta(hours=1): tuple(rest) for hour, *rest in rows}
    assert got == {h: (started[h], *peak) for h, peak in want.items()}
    assert peak_concurrent_streams_hourly(frame(spark, plays).limit(0)).count() == 0


def test_sessions_that_play_at_once(spark):
    plays = made_up_plays()
    sessions = defaultdict(set)
    for ts, ms, user, session in runs(plays):
        if user not in ("", "x", "7"):
            for t in range(ts, ts + ms):
                sessions[int(user), t].add(session)
    want = {}
    for user in {u for u, _ in sessions}:
        own = {t: len(s) for (u, t), s in sessions.items() if u == user}
        shared = [t for t, n in own.items() if n >= 2]
        if shared:
            want[user] = (len(own), len(shared), max(own.values()), min(shared))
    assert want and {r[0]: r[1:] for r in rows_of(shared_account_time(frame(spark, plays)))} == want
