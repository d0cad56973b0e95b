"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it. Documents are linked when their fingerprints differ in
few bits, and a chain of links makes one group.

Links are found without comparing all fingerprints. Cut into ``radius + 2``
blocks, two fingerprints within the radius agree in at least two whole
blocks, so each distinct fingerprint is sent to one place for every two
blocks, and only those that meet there are compared, on bit planes. Where
very many meet, they are dealt into chunks and each two chunks are compared
by a task of their own. A comparison returns links that connect what it found
near each other, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.bit_planes import near_in_block, near_in_runs
from playstar.llm.components import smallest_reachable
from playstar.session import cut_lineage

_CHUNK = 2048  # fingerprints of one place that are compared at once
_BUFFER = 65_536
_SHORT_RUN = 64


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Words are runs of other than ASCII white space, A-Z in lower case.
    Texts with fewer words than a shingle are one shingle; without words the
    fingerprint is 0."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = min(shingle_words, len(words)) - 1
    starts = (ends - lengths)[: len(words) - last].tolist()
    hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[last:].tolist())]
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 100_000):
        own = np.array(hashes[i : i + 100_000], dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(own, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and the fingerprint's 64 bits as a (signed) long."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(own, "doc_id long, print long")


def _places(radius: int) -> Column:
    """For every two blocks, their number and the fingerprint's bits there."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    out = []
    for k, (a, b) in enumerate(combinations(masks, 2)):
        mask = a | b
        signed = mask - (1 << 64) if mask >> 63 else mask
        out.append(F.struct(F.lit(k).alias("blocks"), F.col("print").bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*out)


def _connect(a: np.ndarray, b: np.ndarray, label: np.ndarray) -> Iterator[tuple[int, int]]:
    """The links among (a, b) that connect what ``label`` holds apart;
    ``label`` is brought up to date."""
    while True:
        la, lb = label[a], label[b]
        apart = np.flatnonzero(la != lb)
        if not len(apart):
            return
        # One link for each label that loses its name to a smaller one.
        high, low = np.maximum(la, lb)[apart], np.minimum(la, lb)[apart]
        names, first = np.unique(high, return_index=True)
        yield from zip(a[apart[first]].tolist(), b[apart[first]].tolist())
        to = np.arange(len(label))
        to[names] = low[first]
        while (to[to] != to).any():
            to = to[to]
        label[:] = to[label]


def _compare(radius: int):
    def links_of(prints: np.ndarray, run: np.ndarray | None) -> pa.RecordBatch:
        """Of one large block, or of many short runs."""
        unsigned = prints.view(np.uint64)
        pairs = near_in_block(unsigned, radius) if run is None else near_in_runs(unsigned, run, radius)
        label = np.arange(len(prints))
        found = [link for a, b in pairs for link in _connect(a, b, label)]
        ends = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(prints[ends[:, 0]]), pa.array(prints[ends[:, 1]])], ["a", "b"])

    def whole_runs(keys: list[np.ndarray], prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.ones(len(prints), dtype=bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(prints)))
        run = np.cumsum(new) - 1
        short = (sizes[run] <= _SHORT_RUN) & (sizes[run] > 1)
        if short.any():
            yield links_of(prints[short], run[short])
        for i in np.flatnonzero(sizes > _SHORT_RUN):
            yield links_of(prints[starts[i] : starts[i] + sizes[i]], None)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
            if len(held[0]) < _BUFFER:
                continue
            # The last run may go on in the next batch.
            goes_on = np.all([k == k[-1] for k in held[:-1]], axis=0)
            cut = len(goes_on) - int(np.argmin(goes_on[::-1])) if not goes_on.all() else 0
            if cut:
                yield from whole_runs([k[:cut] for k in held[:-1]], held[-1][:cut])
                held = [x[cut:] for x in held]
        if held and len(held[0]):
            yield from whole_runs(held[:-1], held[-1])

    return compare


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """``prints``: distinct fingerprints in a column ``print``. Links (a, b)
    that connect all fingerprints within ``radius`` bits of each other; two
    that are near may be linked through others."""
    meet = prints.select("print", F.explode(_places(radius)).alias("at")).select("at.*", "print")
    crowded = cut_lineage(
        meet.groupBy("blocks", "bits").agg(F.count("*").alias("n")).where(F.col("n") > _CHUNK)
        .select("blocks", "bits", F.ceil(F.col("n") / _CHUNK).cast("int").alias("chunks"))
    )
    # A fingerprint of chunk c is compared in (c, x) or (x, c) for every chunk x.
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), chunks).cast("int")
    dealt = meet.join(crowded, ["blocks", "bits"], "left").select("blocks", "bits", "print", own.alias("own"), chunks.alias("chunks"))
    dealt = dealt.select("blocks", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"), "print")
    keys = ["blocks", "bits", "low", "high"]
    dealt = dealt.select("blocks", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, print (the fingerprint) and
    component_id, the smallest doc_id that links lead to, itself included.

    Null and empty texts have fingerprint 0 and are linked like others. Rows
    without a doc_id link others but name no group; they get the group's id,
    or null where no member has one. Other columns are ignored.
    """
    own = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(own.groupBy("print").agg(F.min("doc_id").alias("least")))
    roots = smallest_reachable(near_links(distinct.select("print"), radius))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(groups, "root").select("print", "component_id")
    return own.join(members, "print").select("doc_id", "print", "component_id")
