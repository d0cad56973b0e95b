"""Token-id files for training readers: ids in one array per file, document
boundaries in Elias-Fano code.

A file holds the ids of consecutive documents end to end, then the documents'
ends and their doc_ids in Elias-Fano code, then a footer with the sizes. A
reader finds any document's ids by two ``select`` calls, without a table of
64-bit offsets. Files are ordered by doc_id, and ``files.parquet`` beside them
lists those that belong to the data set with their counts.

Each task writes its file under a name of its own, and Spark commits the
file's row in ``files.parquet`` with the task. A task that is run again, or
twice at once, leaves at most a file that no row names.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.llm.elias_fano import EliasFano
from playstar.llm.tokenizing import ID, encode_rows

_MAGIC = b"TOKIDS01"
_FOOTER = "<8sQQQqBB" + "Q" * 6 + "B"
_FILES = "file string, part int, n_docs long, n_tokens long"
_DOCS = "doc_id long, start long, n_tokens long, ids binary"


def arrow_uri(path: str) -> str:
    """A folder as Arrow names it: Hadoop's ``s3a`` and ``s3n`` are its ``s3``.
    Arrow finds the store's credentials and region in the environment."""
    scheme, colon, rest = path.partition("://")
    return f"s3://{rest}" if colon and scheme.lower() in ("s3a", "s3n") else path


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_bytes: int = 2) -> None:
    """Encode every text (null: empty) with the ``tokenizer`` file, append
    ``end_id`` to each document and write ids in ascending doc_id order below
    ``path``, a folder all executors share.

    ``id_bytes`` is 2 for vocabularies up to 65,536 ids, else 4. Documents
    without a doc_id come first; documents that share one stay separate.
    Columns other than doc_id and text are ignored.
    """
    width = np.dtype(f"<u{id_bytes}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"ids-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        store, folder = _open_folder(path)
        lengths: list[int] = []
        doc_ids: list[int | None] = []
        out = None
        for batch in batches:
            if out is None:
                store.create_dir(folder, recursive=True)
                out = store.open_output_stream(f"{folder}/{name}")
            doc_ids += batch.column(0).to_pylist()
            for raw in encode_rows(tokenizer, batch.column(1).to_pylist(), end_id):
                ids = np.frombuffer(raw, dtype=ID)
                if id_bytes < 4 and int(ids.max()) >> (8 * id_bytes):
                    raise ValueError(f"id {int(ids.max())} needs more than {id_bytes} bytes")
                lengths.append(len(ids))
                out.write(ids.astype(width).tobytes())
        if out is None:
            return
        ends = np.cumsum(np.array(lengths, dtype=np.int64))
        known = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
        base = int(known[0]) if len(known) else 0
        codes = [EliasFano.encode(ends), EliasFano.encode(known - base)]
        parts = [p for c in codes for p in c.parts()]
        for p in parts:
            out.write(p)
        out.write(
            struct.pack(_FOOTER, _MAGIC, len(ends), int(ends[-1]), len(known), base, id_bytes, codes[0].low_bits,
                         *map(len, parts), codes[1].low_bits)
        )
        out.close()
        yield pa.RecordBatch.from_pydict(
            {
                "file": pa.array([name]),
                "part": pa.array([task.partitionId()], pa.int32()),
                "n_docs": pa.array([len(ends)]),
                "n_tokens": pa.array([int(ends[-1])]),
            }
        )

    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
    files = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first()).mapInArrow(write, _FILES)
    files.write.parquet(f"{path}/files.parquet")


class TokenFile:
    """One file, opened for reading single documents or runs of them."""

    def __init__(self, store: fs.FileSystem, path: str):
        self._file = store.open_input_file(path)
        size = self._file.size()
        foot = struct.unpack(_FOOTER, self._file.read_at(struct.calcsize(_FOOTER), size - struct.calcsize(_FOOTER)))
        magic, self.n_docs, self.n_tokens, self._n_known, self._base, self._width, low = foot[:7]
        if magic != _MAGIC:
            raise ValueError(f"{path} is no token-id file")
        at, parts = self.n_tokens * self._width, []
        for n in foot[7:13]:
            parts.append(self._file.read_at(n, at))
            at += n
        self._ends = EliasFano(self.n_docs, low, *parts[:3])
        self._ids = EliasFano(self._n_known, foot[13], *parts[3:])

    def start(self, i: int) -> int:
        return self._ends[i - 1] if i else 0

    def starts(self, first: int, stop: int) -> np.ndarray:
        """Starts of documents ``first`` .. ``stop - 1``, then the last one's end."""
        return np.concatenate([[self.start(first)], self._ends.read(first, stop)]).astype(np.int64)

    def doc_ids(self, first: int, stop: int) -> list[int | None]:
        nulls = self.n_docs - self._n_known
        own = self._ids.read(max(first - nulls, 0), max(stop - nulls, 0)) + self._base
        return [None] * (stop - first - len(own)) + own.tolist()

    def tokens(self, start: int, stop: int) -> np.ndarray:
        raw = self._file.read_at((stop - start) * self._width, start * self._width)
        return np.frombuffer(raw, dtype=f"<u{self._width}").astype(ID)


def read_token_files(spark: SparkSession, path: str, docs_at_once: int = 512) -> DataFrame:
    """One row per document of the files below ``path``: doc_id, start (ids
    of all documents before it), n_tokens, and ids as little-endian unsigned
    32-bit numbers. Each file is read by one task, a run of documents at a
    time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open_folder(path)
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(store, f"{folder}/{name}")
                for i in range(0, file.n_docs, docs_at_once):
                    stop = min(i + docs_at_once, file.n_docs)
                    starts = file.starts(i, stop)
                    ids = file.tokens(int(starts[0]), int(starts[-1])).tobytes()
                    at = 4 * (starts - starts[0])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(file.doc_ids(i, stop), pa.int64()),
                            "start": pa.array(starts[:-1] + before),
                            "n_tokens": pa.array(np.diff(starts)),
                            "ids": pa.array([ids[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary()),
                        }
                    )

    files = spark.read.parquet(f"{path}/files.parquet")
    # One row per file, whatever the number of documents.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return listed.repartition(max(files.count(), 1)).mapInArrow(read, _DOCS)
