"""Draw the documents that resemble a target collection most (importance
resampling over hashed word runs).

A feature is a run of one or more consecutive words and falls into the bucket
of its CRC-32. Texts are scanned in portions: the distinct words of a portion,
each bounded by a space on both sides, form an Aho-Corasick automaton that
carries every word's CRC and length, so one pass over the text gives these for
all words in order. A run's CRC is composed from those of its neighbouring
words, without building its text. The buckets of each document are written
once; counting and scoring read them, not the text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.operators.keys import assign_dense_ids
from playstar.session import cut_lineage

_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_TEXT_END = b"\x02"  # no word holds it: normalised texts have no control characters
_LONG_WORD = re.compile(rb"[^ ]{65,}")
_PORTION = 8_000_000  # bytes of text that share an automaton


@cache
def _zero_bytes(power: int) -> np.ndarray:
    """What 2**power appended zero bytes make of a CRC, for each value of each of its four bytes."""
    if power:
        return _moved(_zero_bytes(power - 1), _zero_bytes(power - 1))
    rows = [[zlib.crc32(b"\0", v << at) ^ zlib.crc32(b"\0") for v in range(256)] for at in (0, 8, 16, 24)]
    return np.array(rows, dtype=np.uint32)


def _moved(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRCs of texts that consist of two parts, from the parts' CRCs."""
    for power in range(int(second_length.max(initial=0)).bit_length()):
        first = np.where(second_length >> power & 1 == 1, _moved(_zero_bytes(power), first), first)
    return first ^ second


def _portions(text: bytes) -> Iterator[bytes]:
    """The text cut at spaces; neighbours share the space."""
    start = 0
    while len(text) - start > _PORTION:
        end = text.rfind(b" ", start + 1, start + _PORTION)
        yield text[start : end + 1]
        start = end
    yield text[start:]


def scan_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """CRC and length in bytes of every word of the texts in order; each text
    ends with a length of 0."""
    import ahocorasick

    longer: dict[bytes, bytes] = {}  # a short name for each long word, so that automata stay small

    def name(found: re.Match) -> bytes:
        return longer.setdefault(found[0], b"\x01%d" % len(longer))

    end = b" " + _TEXT_END + b" "
    plain = b" " + b"".join([(t or "").encode().translate(_WORD_BYTES) + end for t in texts])
    plain = _LONG_WORD.sub(name, plain)
    full = {short: word for word, short in longer.items()} | {_TEXT_END: b""}
    crcs, lengths = [], []
    for portion in _portions(plain):
        words = list(set(portion.split()))
        if not words:
            continue
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(words):
            automaton.add_word(f" {word.decode('latin-1')} ", i)
        automaton.make_automaton()
        found = np.fromiter(map(itemgetter(1), automaton.iter(portion.decode("latin-1"))), dtype=np.int64)
        words = [full.get(w, w) for w in words]
        crcs.append(np.array([zlib.crc32(w) for w in words], dtype=np.uint32)[found])
        lengths.append(np.array([len(w) for w in words], dtype=np.int64)[found])
    return np.concatenate(crcs), np.concatenate(lengths)


def text_buckets(texts: list[str | None], run: int, buckets: int) -> tuple[list[int], list[bytes]]:
    """Per text its number of words and the buckets of all its runs of 1 to
    ``run`` words, as whole numbers of ``bucket_type(buckets)``."""
    kind = bucket_type(buckets)
    crc, length = scan_words(texts)
    ends = np.flatnonzero(length == 0).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    after_space = joined_crc(np.full_like(crc, zlib.crc32(b" ")), crc, length)
    found, runs = [], crc
    for n in range(run):
        if n:
            runs = joined_crc(runs[:-1], after_space[n:], length[n:] + 1)
        own = (runs % buckets).astype(kind)
        found.append([own[a : max(a, b - n)].tobytes() for a, b in zip(starts, ends)])
    return [b - a for a, b in zip(starts, ends)], [b"".join(x) for x in zip(*found)]


def bucket_type(buckets: int) -> np.dtype:
    return np.min_scalar_type(buckets - 1).newbyteorder("<")


def with_buckets(docs: DataFrame, run: int = 1, buckets: int = 10_000) -> DataFrame:
    """doc_id, ``words`` (their number) and ``buckets`` (binary) of every row."""
    kept = docs.select("doc_id", "text")
    schema = T.StructType([kept.schema["doc_id"], T.StructField("words", T.LongType()), T.StructField("buckets", T.BinaryType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                words, own = text_buckets(part["text"].to_pylist(), run, buckets)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words, pa.int64()), pa.array(own, pa.binary())], ["doc_id", "words", "buckets"]
                )

    return kept.mapInArrow(scan, schema)


def bucket_counts(features: DataFrame, buckets: int) -> list[int]:
    """How many features of all rows fall into each bucket."""
    kind = bucket_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            n += np.bincount(np.frombuffer(b"".join(batch["buckets"].to_pylist()), kind), minlength=buckets)
        there = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(n[there])], ["bucket", "n"])

    per_task = features.select("buckets").mapInArrow(count, "bucket long, n long")
    found = {r.bucket: r.n for r in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    return [found.get(b, 0) for b in range(buckets)]


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """Thousandths by which a feature of each bucket speaks for the target:
    the logarithm of its share there over that in the source, each bucket
    counting one feature more than it has."""
    all_source, all_target = sum(source) + len(source), sum(target) + len(target)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target)],
        dtype=np.int64,
    )


def _with_weight(features: DataFrame, gains: np.ndarray) -> DataFrame:
    kind = bucket_type(len(gains))
    shared = features.sparkSession.sparkContext.broadcast(gains)
    schema = T.StructType([*features.schema.fields[:2], *(T.StructField(n, T.LongType()) for n in ("n_features", "weight"))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["buckets"].to_pylist()
            sums = np.append(0, np.cumsum(shared.value[np.frombuffer(b"".join(own), kind)]))
            n = np.array([len(x) for x in own], dtype=np.int64) // kind.itemsize
            ends = np.cumsum(n)
            columns = [batch["doc_id"], batch["words"], pa.array(n), pa.array(sums[ends] - sums[ends - n])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return features.mapInArrow(add, schema)


def _luck(seed: str) -> Column:
    """Gumbel noise in thousandths, fixed by seed and doc_id: the greatest
    sums of weight and noise are a draw without replacement by weight."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, run: int = 1, buckets: int = 10_000, min_words: int = 20,
             percent: int = 10, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by
    their likeness to the texts of ``target``.

    Returns, per row of ``docs`` (doc_id, text; other columns are ignored),
    doc_id, words, n_features, weight, score and rank (from 1; null: not
    drawn). Null texts have no words. Equal scores go by doc_id, a missing one
    first; rows that share a doc_id are drawn one by one. Without documents or
    target texts all counts are 0 and the rest holds."""
    features = cut_lineage(with_buckets(docs, run, buckets))
    wanted = with_buckets(target.select(F.lit(0).alias("doc_id"), "text"), run, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    scored = cut_lineage(_with_weight(features, gains).withColumn("score", F.col("weight") + _luck(seed)))
    able = F.col("words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    order = [-F.col("score"), F.col("doc_id"), F.col("weight"), F.col("words")]
    ranked = assign_dense_ids(scored.where(able), order, "rank", start=1)
    place = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(*scored.columns, place).unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    )
