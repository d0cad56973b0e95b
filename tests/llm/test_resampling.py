"""Resampling against a plain count of words, over texts made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from playstar.llm.resampling import joined_crc, resample, scan_words, text_buckets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i : i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]


def plain_draw(docs, target, n, buckets, min_words, percent):
    """Rows (doc_id, n_features, weight, score, rank) by the definition."""
    def hashed(text):
        return [zlib.crc32(r.encode()) % buckets for r in runs(text, n)]

    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(hashed(text))
    for text in target:
        wanted.update(hashed(text))
    all_s, all_t = source.total() + buckets, wanted.total() + buckets
    found = []
    for doc_id, text in docs:
        own = hashed(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((source[b] + 1) * all_t))) for b in own)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append((doc_id, len(own), weight, score, len(runs(text, 1)) >= min_words))
    able = sorted((-s, d) for d, _, _, s, ok in found if ok)
    rank = {d: i + 1 for i, (_, d) in enumerate(able[: percent * len(able) // 100])}
    return sorted((d, n, w, s, rank.get(d)) for d, n, w, s, _ in found)


TEXTS = [
    None, "", " ", "One", "one two ONE two", "a-b_c\x00d\x7fe", "Été été x 中文", "0 9 : /",
    "long" * 5000 + " tail " + "long" * 5000, "\x01\x02 1 2 3", "word " * 70, "x" * 64 + " " + "x" * 65,
]


def test_runs_of_words_get_the_bucket_of_their_text():
    for n in (1, 2, 3):
        words, own = text_buckets(TEXTS, n, 10_000)
        assert words == [len(runs(t, 1)) for t in TEXTS]
        for text, found in zip(TEXTS, own):
            assert np.frombuffer(found, "<u2").tolist() == [zlib.crc32(r.encode()) % 10_000 for r in runs(text, n)]


def test_texts_longer_than_a_portion_keep_all_words(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(3000))
    whole = scan_words([text, "end"])
    monkeypatch.setattr("playstar.llm.resampling._PORTION", 50)
    for a, b in zip(whole, scan_words([text, "end"])):
        assert a.tolist() == b.tolist()


def test_composed_checksums():
    first, second = [b"", b"a", b"some words"], [b"xyz" * 1000, b"", b" more"]
    crc = [np.array([zlib.crc32(x) for x in side], dtype=np.uint32) for side in (first, second)]
    joined = joined_crc(*crc, np.array([len(x) for x in second]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]


def test_draw_equals_plain_count(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choice(words, size=n))) for i, n in enumerate(rng.integers(0, 60, size=150))]
    docs += [(1000 + i, t) for i, t in enumerate(TEXTS)]
    target = ["w1 w2 w3 w4", None, "w1 w1 été"]
    rows = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, words string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for n, buckets in ((1, 10_000), (2, 50)):
        got = resample(rows, wanted, run=n, buckets=buckets)
        got = got.select("doc_id", "n_features", "weight", "score", "rank").collect()
        assert sorted(map(tuple, got)) == plain_draw(docs, target, n, buckets, 20, 10)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)], schema)
    none = spark.createDataFrame([], schema)
    got = resample(rows, none, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]
    assert resample(none, none).count() == 0
