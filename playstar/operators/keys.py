"""Dense, repeatable surrogate keys without a single-task global sort.

A global ``row_number()`` puts every row into one task, and
``monotonically_increasing_id`` alone leaves gaps that depend on the
partitioning. Instead the rows are range-partitioned and sorted on the
ordering columns (Spark samples the keys, so partitions come out balanced even
when a few values are very frequent), each row's partition and position inside
its sorted partition are recorded and written to the checkpoint folder, and a
per-partition offset (a table with one row per partition) turns the position
into the global rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.session import cut_lineage, partitioned_by_range

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "id",
    start: int | Column = 0,
    num_partitions: int | None = None,
    ranges_of: int | None = None,
    distinct: bool = False,
    in_ranges: bool = False,
) -> DataFrame:
    """Number the rows ``start`` .. ``start + n - 1`` in ascending order of
    ``order_by`` (nulls first). Ties get consecutive ids in an arbitrary but
    fixed order; pass a total order for repeatable ids.

    The id column is placed first; the remaining columns keep their order.

    ``ranges_of`` cuts the ranges by the first so many columns only, when few
    rows share their values: Spark samples these columns on the driver.
    ``distinct`` keeps one of the rows that are equal in ``order_by``.
    ``in_ranges`` says that the partitions of ``df`` are such ranges already.
    """
    keys = [_asc(c) for c in order_by]
    if distinct:
        # Equal rows share a range and stand together in its order, so that
        # removing them takes neither another shuffle nor a table of all rows.
        first = F.row_number().over(Window.partitionBy(*order_by).orderBy(order_by[0])) == 1
        ranges = partitioned_by_range(df, keys[:ranges_of], num_partitions)
        ordered = ranges.select("*", first.alias("_first")).where("_first").drop("_first").sortWithinPartitions(*keys)
    else:
        ranges = df if in_ranges else partitioned_by_range(df, keys[:ranges_of], num_partitions)
        ordered = ranges.sortWithinPartitions(*keys)
    # Partition index and position inside the sorted partition are read in
    # the same task that sorts, then written with the rows, so they stay
    # consistent however the written table is split when read back.
    positioned = cut_lineage(
        ordered.select("*", F.spark_partition_id().alias("_pid")).withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS),
        )
    )
    # One row per partition: the size of the offset table is bounded by the
    # partition count, never by the data, so broadcasting it is safe.
    sizes = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    base = start if isinstance(start, Column) else F.lit(start).cast("long")
    out = positioned.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, (base + F.col("_off") + F.col("_pos")).cast("long")
    )
    return out.select(id_col, *df.columns)
