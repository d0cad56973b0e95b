"""Benchmark items in documents, also when reworded (latent semantic retrieval).

1. Documents are written once as numbers: the place of each word in the
   benchmark's vocabulary, 0 for all other words. Later steps read only that.
2. Passages of 16 words are the rows of a TF-IDF matrix. Its leading right
   singular vectors come from a randomised decomposition: each passage is
   added, with a random sign, to one of 256 rows, and the sums of all tasks
   are a small matrix with nearly the same singular vectors.
3. Windows of one, two or four passages, which overlap by half or more, are
   compared with the benchmark items of that length by their cosine in that
   space, in blocks. A word counts once in each window, so that repeated
   lines beside an item do not outweigh it.
4. Each item's rarest four words in a row are looked up at every place, so
   that an exact copy is found wherever it starts and whatever is beside it.
5. Around each place found, the longest common subsequence of words decides:
   an item leaked if nearly all of it is there in order, or much of it
   together with its answer.

What a worker holds depends on the benchmark, not on the documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.session import cut_lineage

PASSAGE = 16
HALF = PASSAGE // 2
WINDOWS = (1, 2, 4)  # passages
RUN = 4
_SKETCH_ROWS = 256
_WORDS_AT_ONCE = 256
_EDGE = re.compile(r"^\W+|\W+$")
_LAST_SENTENCE = re.compile(r"[^.!?\n]*[.!?\s]*$")
_BLOCK = 1 << 20  # words handled at once
_HALVES_AT_ONCE = 4096


@dataclass(frozen=True)
class Thresholds:
    """A window with this ``cosine`` to an item, and this ``cover`` of the
    item's length in the latent space, is a candidate. Of an item's words,
    ``most`` in order are a leak, or ``much`` if also ``most`` of the answer's
    are there."""

    cosine: float = 0.6
    cover: float = 0.4
    most: float = 0.8
    much: float = 0.6


CACHED_WORDS = 1_000_000  # about 100 MB in a worker


class _Numbers(dict):
    """A word's number, whatever its case and the punctuation around it;
    ``kept`` words are remembered."""

    def __init__(self, vocabulary: dict[str, int], kept: int = CACHED_WORDS):
        super().__init__()
        self._kept = kept
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        number = self._vocabulary.get(_EDGE.sub("", word).lower(), 0)
        if len(word) < 100 and len(self) < self._kept:
            self[word] = number
        return number

    def of(self, text: str) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.int32, count=len(words))


@dataclass(frozen=True)
class Items:
    """The benchmark in numbers. ``answers``: the item's answer, or its last
    sentence where the benchmark has no answers."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: dict[str, int]


def read_items(benchmark: DataFrame) -> Items:
    """``benchmark``: item_id, text and perhaps answer. Items without words
    are left out; the benchmark must fit into a worker's memory."""
    answer = "answer" if "answer" in benchmark.columns else F.lit(None).cast("string").alias("answer")
    rows = [r for r in benchmark.select("item_id", "text", answer).distinct().collect() if r.text and r.text.strip()]
    rows.sort(key=lambda r: (str(r.item_id), r.text))
    answers = [r.answer or _LAST_SENTENCE.search(r.text.strip().rstrip(".!?"))[0] for r in rows]
    words = {_EDGE.sub("", w).lower() for r, a in zip(rows, answers) for w in f"{r.text} {a}".split()} - {""}
    vocabulary = {w: i for i, w in enumerate(sorted(words), 1)}
    numbers = _Numbers(vocabulary)
    return Items([r.item_id for r in rows], [numbers.of(r.text) for r in rows], [numbers.of(a) for a in answers], vocabulary)


def _numbered(docs: DataFrame, items: Items, cached_words: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items.vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers(shared.value, cached_words)
        for batch in batches:
            words = pa.array([numbers.of(t.as_py() or "").tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), words], ["doc_id", "words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(number, "doc_id long, words binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Documents, their words end to end, and each document's first passage
    (of the block's; the last entry is their number). Documents start at a
    passage of their own; very long ones make a block alone."""

    def block(docs: list, texts: list[np.ndarray]) -> tuple[list, np.ndarray, np.ndarray]:
        passages = np.array([-(-len(t) // PASSAGE) for t in texts], dtype=np.int64)
        first = np.concatenate([[0], np.cumsum(passages)])
        words = np.zeros(first[-1] * PASSAGE, dtype=np.int32)
        for at, t in zip(first.tolist(), texts):
            words[at * PASSAGE : at * PASSAGE + len(t)] = t
        return docs, words, first

    docs, texts, n = [], [], 0
    for batch in batches:
        for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = np.frombuffer(raw.as_py(), dtype=np.int32)
            docs.append(doc_id)
            texts.append(words)
            n += len(words)
            if n >= _BLOCK:
                yield block(docs, texts)
                docs, texts, n = [], [], 0
    if docs:
        yield block(docs, texts)


def _held(words: np.ndarray, size: int) -> np.ndarray:
    """How many passages hold each benchmark word."""
    ordered = np.sort(words.reshape(-1, PASSAGE), axis=1)
    new = np.ones(ordered.shape, dtype=bool)
    new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    return np.bincount(ordered[new], minlength=size)


def _idf(numbered: DataFrame, size: int) -> np.ndarray:
    """Weight of each vocabulary word by the passages of all documents that
    hold it. Even a word in all of them keeps some, so that an item that leaked
    very often is still found."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passages = np.zeros(size, dtype=np.int64), 0
        for _, words, first in _blocks(batches):
            held += _held(words, size)
            passages += int(first[-1])
        held[0] = passages
        there = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(held[there])], ["word", "n"])

    rows = numbered.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(size)
    for r in rows:
        held[r.word] = r.n
    idf = np.log((held[0] + 1) / (held + 1)) + 0.1
    idf[0] = 0
    return idf


def singular_vectors(numbered: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """(words, rank): about the leading right singular vectors of the
    passages' TF-IDF matrix."""
    size = len(idf)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([7, TaskContext.get().partitionId()])
        total = np.zeros(_SKETCH_ROWS * size)
        for _, words, first in _blocks(batches):
            row = random.integers(0, _SKETCH_ROWS, int(first[-1]))
            sign = random.choice([-1.0, 1.0], int(first[-1]))
            at = np.flatnonzero(idf[words])
            total += np.bincount(row[at // PASSAGE] * size + words[at], idf[words[at]] * sign[at // PASSAGE], len(total))
        columns = total.reshape(_SKETCH_ROWS, size).T.astype(np.float32)
        parts = [columns[i : i + _WORDS_AT_ONCE].tobytes() for i in range(0, size, _WORDS_AT_ONCE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])

    def add_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(raw.as_py(), dtype=np.float32).astype(np.float64)
        values = [x.tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(values, pa.binary())], ["part", "sums"])

    schema = "part int, sums binary"
    parts = numbered.mapInArrow(add_up, schema).repartition("part").mapInArrow(add_tasks, schema).collect()
    sketch = np.zeros((size, _SKETCH_ROWS))
    for r in parts:
        own = np.frombuffer(r.sums).reshape(-1, _SKETCH_ROWS)
        sketch[r.part * _WORDS_AT_ONCE :][: len(own)] = own
    return np.linalg.svd(sketch, full_matrices=False)[0][:, :rank]


def common_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, leaving out zeros: all of
    ``a`` at once, one bit a word."""
    places: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        if w:
            places[w] = places.get(w, 0) | 1 << i
    free = full = (1 << len(a)) - 1
    for w in b[b > 0].tolist():
        if w in places:
            hit = free & places[w]
            free = ((free + hit) | (free - hit)) & full
    return (full ^ free).bit_count()


def _window(n_words: int) -> int:
    """The shortest window that holds so many words, or the longest."""
    return next((w for w in WINDOWS if w * PASSAGE >= n_words), WINDOWS[-1])


def _repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and word of every occurrence after a word's first in its row, by
    row; zeros are left out."""
    ordered = np.sort(windows, axis=1)
    row, at = np.nonzero((ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] > 0))
    return row, ordered[row, at]


def _run_keys(words: np.ndarray) -> np.ndarray:
    """A number for each ``RUN`` words in a row, spread over 64 bits."""
    keys = np.zeros(max(len(words) - RUN + 1, 0), dtype=np.uint64)
    for k in range(RUN):
        keys = (keys + words[k : k + len(keys)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys


class _Runs:
    """Each item's rarest run of words. Items shorter than a run have none."""

    def __init__(self, items: list[np.ndarray], idf: np.ndarray):
        found = []
        for i, words in enumerate(items):
            if len(words) >= RUN:
                at = int(np.argmax(np.convolve(idf[words], np.ones(RUN), "valid")))
                found.append((int(_run_keys(words[at : at + RUN])[0]), i, at))
        found.sort()
        self._keys = np.array([f[0] for f in found], dtype=np.uint64)
        self._places = [f[1:] for f in found]
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self._keys >> np.uint64(44)] = True

    def places(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Where a run is, its item, and its place in the item."""
        keys = _run_keys(words)
        there = np.flatnonzero(self._maybe[keys >> np.uint64(44)])
        low, high = (np.searchsorted(self._keys, keys[there], side) for side in ("left", "right"))
        for k in np.flatnonzero(low < high):
            for item, at in self._places[low[k] : high[k]]:
                yield int(there[k]), item, at


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 160, limits: Thresholds = Thresholds(),
               cached_words: int = CACHED_WORDS) -> DataFrame:
    """One row per document and benchmark item that leaked into it: doc_id,
    item_id, start_word and end_word (where it was looked for), cosine,
    in_order (share of the item's words there in order) and answer (the same
    of its answer).

    Null and empty texts hold nothing; rows that share a doc_id are searched
    separately. Without documents or items there are no rows. Other columns
    are ignored. Each worker keeps the numbers of ``cached_words`` words.
    """
    spark = docs.sparkSession
    kind = dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id long, item_id {kind}, start_word long, end_word long, cosine double, in_order double, answer double"
    items = read_items(benchmark)
    if not items.ids:
        return spark.createDataFrame([], schema)
    numbered = cut_lineage(_numbered(docs, items, cached_words))
    idf = _idf(numbered, len(items.vocabulary) + 1)
    # Rare words tell items apart, so they weigh twice.
    space = (idf[:, None] ** 2 * singular_vectors(numbered, idf, rank)).astype(np.float32)
    # Items longer than the longest window are looked for by parts of that length.
    longest = WINDOWS[-1] * PASSAGE
    parts = [(i, w[a : a + longest]) for i, w in enumerate(items.words) for a in range(0, len(w), longest)]
    sought = {}
    for width in WINDOWS:
        own = [(i, space[np.unique(w)].sum(axis=0)) for i, w in parts if _window(len(w)) == width]
        own = [(i, v, np.linalg.norm(v)) for i, v in own if v.any()]
        if own:
            item, vector, length = zip(*own)
            sought[width] = np.array(item), (np.stack(vector) / np.array(length)[:, None]).T.astype(np.float32), np.array(length, dtype=np.float32)
    shared = spark.sparkContext.broadcast((items, space, sought, _Runs(items.words, idf)))

    def candidates(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """First word, end, item and cosine of places near an item."""
        items, space, sought, runs = shared.value
        for place, item, at in runs.places(words):
            own, end = items.words[item], place - at + len(items.words[item])
            begin = int(first[np.searchsorted(first, place // PASSAGE, side="right") - 1]) * PASSAGE
            start = max(begin, place - at)
            a, b = (space[np.unique(w)].sum(axis=0) for w in (own, words[start:end]))
            yield start, end, item, float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-9))
        left = 2 * np.repeat(first[1:], np.diff(first)).repeat(2) - np.arange(2 * first[-1])  # halves to the document's end
        padded = np.concatenate([words, np.zeros(longest, dtype=np.int32)])
        for begin in range(0, len(left), _HALVES_AT_ONCE):
            near = left[begin : begin + _HALVES_AT_ONCE]
            own = padded[begin * HALF : (begin + len(near)) * HALF + longest]
            # Word 0, which stands for all others, has no weight.
            sums = space[own[::HALF]]
            for k in range(1, HALF):
                sums += space[own[k::HALF]]
            for width, (item, vectors, length) in sought.items():
                step = 1 if width == 1 else 2
                inside = near[::step, None] > np.arange(2 * width)
                windows = sum(sums[k : k + len(near) : step] * inside[:, k, None] for k in range(2 * width))
                held = sliding_window_view(own, width * PASSAGE)[: len(near) * HALF : step * HALF]
                window, word = _repeats(held * inside.repeat(HALF, axis=1))
                if len(window):
                    new = np.flatnonzero(np.diff(window, prepend=-1))
                    windows[window[new]] -= np.add.reduceat(space[word], new, axis=0)
                norms = np.maximum(np.linalg.norm(windows, axis=1), 1e-9)
                dots = windows @ vectors
                least = np.maximum(limits.cosine * norms[:, None], limits.cover * length)
                for w, p in zip(*np.nonzero(dots >= least)):
                    start = (begin + int(w) * step) * HALF
                    yield start, start + width * PASSAGE, int(item[p]), float(dots[w, p] / norms[w])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value[0]
        counts = [Counter(w[w > 0].tolist()) for w in items.words]
        for docs, words, first in _blocks(batches):
            found: dict[tuple[int, int], tuple] = {}
            for start, end, item, cosine in candidates(words, first):
                doc = int(np.searchsorted(first, start // PASSAGE, side="right")) - 1
                own, answer = items.words[item], items.answers[item]
                begin = int(first[doc]) * PASSAGE
                start = max(begin, start - len(own))
                end = min(int(first[doc + 1]) * PASSAGE, end + len(own))
                there = words[start:end]
                words_there = set(there.tolist())
                if sum(n for w, n in counts[item].items() if w in words_there) < limits.much * len(own):
                    continue
                share = common_in_order(own, there) / len(own)
                if share < limits.much:
                    continue
                answered = common_in_order(answer, there) / max(len(answer), 1)
                if share >= limits.most or answered >= limits.most:
                    new = (share, answered, cosine, start - begin, end - begin)
                    found[doc, item] = max(found.get((doc, item), new), new)
            rows = [(docs[d], items.ids[i], s, e, c, share, answered) for (d, i), (share, answered, c, s, e) in sorted(found.items())]
            if rows:
                types = [pa.int64(), None, pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                names = ["doc_id", "item_id", "start_word", "end_word", "cosine", "in_order", "answer"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return numbered.mapInArrow(search, schema)
