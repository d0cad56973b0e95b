"""Ordered-sequence operators that stay balanced when one group is huge.

``Window.partitionBy(user)`` puts every row of a user into one task; a
user (or session) holding a large share of the data then runs alone. Here
the rows are instead range-partitioned on (group, order): Spark samples the
keys, so partitions come out of equal size and a large group simply spans
several consecutive partitions. Each row's partition and position are
recorded and written to the checkpoint folder; window functions then run
per partition, and the only cross-partition facts - a partition's first and
last row, the last value carried out of it - live in a table with one row
per partition, small enough to broadcast whatever the data size.

Because a group's rows are contiguous in the range order, a partition can
only continue the group that ended the previous non-empty partition, which
is all the boundary repair has to handle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.session import cut_lineage, range_partitioned

_POSITION_BITS = 33


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _same_group(group_cols: Sequence[str], left: str, right: str = "") -> Column:
    cond = F.lit(True)
    for g in group_cols:
        cond = cond & F.col(f"{left}{g}").eqNullSafe(F.col(f"{right}{g}"))
    return cond


def position_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                  num_partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on (group, order), with their
    partition ``_pid`` and position ``_pos``, written to the checkpoint
    folder."""
    keys = [_asc(c) for c in (*group_cols, *order_cols)]
    ordered = range_partitioned(df, keys, num_partitions)
    return cut_lineage(
        ordered.select("*", F.spark_partition_id().alias("_pid")).withColumn(
            "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)
        )
    )


def _in_partition() -> Window:
    return Window.partitionBy("_pid").orderBy("_pos")


def with_neighbour(positioned: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                   direction: str = "previous") -> DataFrame:
    """Adds ``<prefix>_<v>`` for each value column: the value on the
    previous (or next) row of the same group in the range order, null at
    the group's first (or last) row. ``prefix`` is ``prev`` or ``next``."""
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prev = direction == "previous"
    prefix = "prev" if prev else "next"
    carried = [*group_cols, *value_cols]
    # The row just across each partition boundary: the last row of the
    # previous non-empty partition, or the first row of the next one.
    edge = positioned.groupBy("_pid").agg(
        (F.max_by if prev else F.min_by)(F.struct(*carried), "_pos").alias("_edge")
    )
    across = Window.orderBy("_pid")
    edges = edge.select(
        "_pid", (F.lag if prev else F.lead)("_edge").over(across).alias("_across")
    ).select("_pid", *[F.col(f"_across.{c}").alias(f"_x_{c}") for c in carried])
    w = _in_partition()
    shift = F.lag if prev else F.lead
    inside = positioned.select(
        "*", *[shift(c).over(w).alias(f"_n_{c}") for c in carried],
        shift(F.lit(1)).over(w).alias("_n_present"),
    )
    joined = inside.join(F.broadcast(edges), "_pid", "left")
    at_edge = F.col("_n_present").isNull()
    same_inside = _same_group(group_cols, "_n_")
    same_across = _same_group(group_cols, "_x_")
    out = joined.select(
        *positioned.columns,
        *[
            F.when(at_edge, F.when(same_across, F.col(f"_x_{v}"))).otherwise(
                F.when(same_inside, F.col(f"_n_{v}"))
            ).alias(f"{prefix}_{v}")
            for v in value_cols
        ],
    )
    return out


def carry_forward(positioned: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the last non-null ``value_col`` at or before each
    row within its group (in range order). Every group's first row must
    hold a value, as a session's or span's first event does."""
    w = _in_partition().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = positioned.select("*", F.last(value_col, ignorenulls=True).over(w).alias("_fill"))
    # Per partition: its first group, its last group and the last value
    # carried out of it for that last group.
    summary = positioned.groupBy("_pid").agg(
        F.min_by(F.struct(*group_cols), "_pos").alias("_first"),
        F.max_by(F.struct(*group_cols), "_pos").alias("_last"),
        F.max_by(
            F.struct(F.struct(*group_cols).alias("g"), F.col(value_col).alias("v")),
            F.when(F.col(value_col).isNotNull(), F.col("_pos")),
        ).alias("_valued"),
    ).select(
        "_pid", "_first", "_last",
        # the value leaving the partition for its last group, if that group
        # has one here (a group continuing from earlier partitions may not)
        F.when(F.col("_valued.g").eqNullSafe(F.col("_last")), F.col("_valued.v")).alias("_out"),
    )
    by_group = Window.partitionBy("_last").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    running = summary.select("*", F.last("_out", ignorenulls=True).over(by_group).alias("_through"))
    across = Window.orderBy("_pid")
    carry = running.select(
        "_pid", "_first",
        F.lag("_last").over(across).alias("_prev_last"),
        F.lag("_through").over(across).alias("_prev_through"),
    ).select("_pid", F.when(F.col("_first").eqNullSafe(F.col("_prev_last")), F.col("_prev_through")).alias("_carry"))
    return filled.join(F.broadcast(carry), "_pid", "left").select(
        *positioned.columns, F.coalesce(F.col("_fill"), F.col("_carry")).alias(out_col)
    )


def running_total(df: DataFrame, order_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over all rows up to and
    including each one. Rows must differ in ``order_cols``. Every partition
    adds up its own rows; only its sum moves on to the later ones."""
    positioned = position_rows(df, (), order_cols)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = positioned.groupBy("_pid").agg(F.sum(value_col).alias("_sum"))
    earlier = sums.select("_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier"))
    own = F.sum(value_col).over(_in_partition().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return positioned.select("*", own.alias("_own")).join(F.broadcast(earlier), "_pid").select(
        *df.columns, (F.col("_own") + F.col("_earlier")).alias(out_col)
    )
