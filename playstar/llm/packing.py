"""Packing documents into fixed-length training sequences.

Pieces longer than a third of a sequence fit at most two to a sequence: they
are matched greedily, the longest first, each with the longest partner that
still fits, which gives the most pairs. Shorter pieces then go, longest
first, where they leave the smallest gap, and into new sequences when no gap
holds them.

Where a piece goes depends on its length alone, so the plan is made from the
number of pieces of each length (at most ``capacity`` numbers) and says, for
each length, which run of pieces goes to which sequences. The pieces
themselves are never gathered or sorted: each is numbered among those of its
length by the task that made it, and looks its place up.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm.tokenizing import CACHED_WORDS, encode_rows
from playstar.session import cut_lineage

_PIECES = "doc_id long, piece int, start long, length int, ids binary, nth long, part int"
_BROADCAST_ROWS = 4_000_000  # about 100 MB


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """From the number of pieces of each length: (how many sequences, their
    pieces' lengths in order), covering every piece once."""
    left = {n: c for n, c in counts.items() if c > 0}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    groups: list[list] = []  # [sequences, lengths]
    large = sorted(n for n in left if 3 * n > capacity)
    for a in reversed(large):
        while left.get(a):
            fits = [b for b in large[: bisect_left(large, capacity - a + 1)] if b <= a and left[b] > (b == a)]
            if not fits:
                groups.append([left[a], (a,)])
                left[a] = 0
                break
            b = fits[-1]
            n = left[a] // 2 if a == b else min(left[a], left[b])
            left[a] -= n
            left[b] -= n
            groups.append([n, (a, b)])
    # Groups by gap, and the gaps in order: the smallest that is large enough comes first.
    by_gap: dict[int, list[list]] = defaultdict(list)
    gaps: list[int] = []

    def put(group: list) -> None:
        gap = capacity - sum(group[1])
        if not by_gap[gap]:
            insort(gaps, gap)
        by_gap[gap].append(group)

    for g in groups:
        put(g)
    for a in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[a]
        while todo:
            k = bisect_left(gaps, a)
            if k == len(gaps):
                each = min(capacity // a, todo)
                n = todo // each
                put([n, (a,) * each])
                todo -= n * each
                continue
            gap = gaps[k]
            n, lengths = group = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps.pop(k)
            each = min(gap // a, todo)
            take = min(n, todo // each)
            if take < n:
                put([n - take, lengths])
            group[0], group[1] = take, lengths + (a,) * each
            put(group)
            todo -= take * each
    return [(n, lengths) for gap in gaps for n, lengths in by_gap[gap]]


def _runs(plan: list[tuple[int, tuple[int, ...]]], capacity: int):
    """The plan as a table sorted by (length, number among those of that
    length): the run's first piece, its sequence and its place there."""
    seen = np.zeros(capacity + 1, dtype=np.int64)
    rows, first = [], 0
    for n, lengths in plan:
        at = 0
        for a in lengths:
            rows.append((a, seen[a], first, at))
            seen[a] += n
            at += a
        first += n
    table = np.array(rows or [(0, 0, 0, 0)], dtype=np.int64)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def tokenize_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, cached_words: int) -> DataFrame:
    """Each document's ids (null text: none) and ``end_id``, cut into pieces
    of ``capacity`` ids where longer. ``part`` and ``nth`` number the pieces
    of equal length within the task that made them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids", "nth")}
            held = 0

            def full() -> pa.RecordBatch:
                types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int32(),
                         "ids": pa.binary(), "nth": pa.int64()}
                arrays = {k: pa.array(v, types[k]) for k, v in rows.items()}
                arrays["part"] = pa.array([part] * len(rows["nth"]), pa.int32())
                return pa.RecordBatch.from_pydict(arrays)

            encoded = encode_rows(tokenizer, batch.column(1).to_pylist(), end_id, cached_words=cached_words)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded):
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    n = len(own) // 4
                    for key, value in zip(rows, (doc_id, k, at // 4, n, own, seen[n])):
                        rows[key].append(value)
                    seen[n] += 1
                    held += len(own)
                if held > 16_000_000:
                    yield full()
                    rows, held = {k: [] for k in rows}, 0
            yield full()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    One row per piece: doc_id, piece (from 0), start (the document's ids
    before it), length, ids (little-endian unsigned 32-bit), sequence_id and
    offset (the piece's place there; places have no gaps). Only documents
    longer than ``capacity`` are cut. Null and empty texts are one end id.
    Documents that share a doc_id, or lack one, are packed separately. Other
    columns are ignored; no documents give no rows. Each worker keeps the ids of
    ``cached_words`` words; fewer take less memory and more time.
    """
    pieces = cut_lineage(tokenize_pieces(docs, tokenizer, end_id, capacity, cached_words))
    # How many pieces of each length earlier tasks made.
    by_task = cut_lineage(pieces.groupBy("part", "length").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    if by_task.count() <= _BROADCAST_ROWS:
        bases = F.broadcast(bases)
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.sparkContext.broadcast(_runs(plan_sequences(counts, capacity), capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table = runs.value
        # Lengths are below 2^20 and numbers below 2^43: one sorted key finds the run.
        keys = (table[:, 0] << 43) | table[:, 1]
        row = table[np.searchsorted(keys, (length.to_numpy(np.int64) << 43) | number.to_numpy(np.int64), side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + number.to_numpy() - row[:, 1], "offset": row[:, 3]})

    placed = pieces.join(bases, ["part", "length"]).withColumn("at", place("length", F.col("base") + F.col("nth")))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "at.sequence_id", "at.offset"
    )
