"""Vectors as short codes: each is cut into parts, and each part is stored as
the number of the nearest entry in its codebook (product quantisation).

Everything is counted in whole numbers, so results do not depend on how the
rows are divided. Vectors are written once in blocks. A block has, for every
dimension, a dictionary of its distinct values and each vector's place in it.
Squared differences to the codebook entries are worked out once per distinct
value; a part's distances are then looked up by those places and added.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.session import cut_lineage

_BLOCK = 4096  # vectors; places in a dictionary fit into 16 bits
_GREATEST = 1 << 24  # size of a whole-number component, so that no distance overflows


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(vectors.astype(np.float64) * scale)
    return np.clip(scaled, -_GREATEST, _GREATEST).astype(np.int64)


def _blocks(vectors: DataFrame, vector_col: str, keep: Sequence[str], dims: int, scale: int) -> DataFrame:
    """Rows of up to _BLOCK vectors: the kept columns as arrays, and per
    dimension the distinct ``values`` and each vector's ``places`` in them."""
    fields = [T.StructField(c, T.ArrayType(vectors.schema[c].dataType)) for c in keep]
    fields += [T.StructField(c, T.ArrayType(T.BinaryType())) for c in ("values", "places")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                flat = part[vector_col].flatten().to_numpy(zero_copy_only=False)
                own = whole_numbers(flat.reshape(-1, dims), scale)
                found = [np.unique(own[:, d], return_inverse=True) for d in range(dims)]
                columns = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part[c]) for c in keep]
                columns.append(pa.array([[v.tobytes() for v, _ in found]], pa.list_(pa.binary())))
                columns.append(pa.array([[p.astype("<u2").tobytes() for _, p in found]], pa.list_(pa.binary())))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return vectors.select(vector_col, *keep).mapInArrow(build, T.StructType(fields))


def _dictionaries(batch: pa.RecordBatch, row: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per dimension the block's distinct values and the vectors' places in them."""
    values, places = batch["values"][row].as_py(), batch["places"][row].as_py()
    return [(np.frombuffer(v, "<i8"), np.frombuffer(p, "<u2")) for v, p in zip(values, places)]


def nearest(block: list[tuple[np.ndarray, np.ndarray]], books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every part and vector of a block the nearest entry (the first of
    equals) and its squared distance. ``books``: part, entry, position."""
    entries, errors = [], []
    for i, book in enumerate(books):
        width = book.shape[1]
        away = 0
        for (values, places), own in zip(block[i * width : (i + 1) * width], book.T):
            away = away + ((values[:, None] - own) ** 2)[places]
        best = away.argmin(axis=1)
        entries.append(best)
        errors.append(np.take_along_axis(away, best[:, None], axis=1)[:, 0])
    return np.array(entries), np.array(errors)


def _moved_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to
    it. Tasks add up their own parts; only sums leave them."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last position counts the parts.
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                block = _dictionaries(batch, row)
                for i, best in enumerate(nearest(block, books)[0]):
                    sums[i, :, width] += np.bincount(best, minlength=entries)
                    for at, (values, places) in enumerate(block[i * width : (i + 1) * width]):
                        own = np.bincount(best, weights=values[places], minlength=entries)
                        sums[i, :, at] += own.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["slot", "total"])

    per_task = blocks.select("values", "places").mapInArrow(add, "slot long, total long")
    sums = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    for r in per_task.groupBy("slot").agg(F.sum("total").alias("total")).collect():
        sums[r.slot] = r.total
    sums = sums.reshape(parts, entries, width + 1)
    n = sums[:, :, width:]
    return np.where(n > 0, sums[:, :, :width] // np.maximum(n, 1), books)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     keep: Sequence[str] = (), parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position).

    The rows have ``id_col``, the columns of ``keep``, ``code`` (per part the
    number of its entry) and ``error`` (squared distance to the entries, in
    units of 1/scale). Codebooks start as the vectors with the smallest ids
    (missing ones last) and move ``rounds`` times to the mean of their parts.

    Rows whose vector is null or holds a null, NaN or infinite component are
    left out, and so are those of another length than the first vector's.
    Components count as at most 4096 in size at the default scale. With fewer
    rows than ``entries`` the codebooks are shorter; without any they are
    empty, as is the result."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = vectors.where(x.isNotNull() & (F.size(x) > 0) & finite)
    first = whole.select(id_col, vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).collect()
    columns = [id_col, *(c for c in keep if c != id_col)]
    dims = len(first[0][vector_col]) if first else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components cannot be cut into {parts} equal parts")
    start = np.array([r[vector_col] for r in first if len(r[vector_col]) == dims], dtype=np.float64).reshape(-1, dims)
    books = whole_numbers(start, scale).reshape(-1, parts, dims // parts).transpose(1, 0, 2)
    blocks = cut_lineage(_blocks(whole.where(F.size(x) == dims), vector_col, columns, dims, scale))
    if first:
        for _ in range(rounds):
            books = _moved_books(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, errors = nearest(_dictionaries(batch, row), books)
                starts = pa.array(np.arange(0, codes.size + 1, parts, dtype=np.int32))
                code = pa.ListArray.from_arrays(starts, pa.array(codes.T.ravel().astype(np.int32)))
                kept = [batch[c][row].values for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, code, pa.array(errors.sum(axis=0))], [*columns, "code", "error"])

    schema = T.StructType([*(vectors.schema[c] for c in columns), T.StructField("code", T.ArrayType(T.IntegerType())),
                           T.StructField("error", T.LongType())])
    return blocks.mapInArrow(encode, schema), books
