"""NOT NULL enforcement and key audits.

Parquet stores nulls in columns declared NOT NULL, and declared keys are not
enforced at all, so the table specs carry the constraints and these operators
apply them: a guard that fails the write, and reports that count violations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the job when a required column holds a null.

    The check sits inside the projected column, so it runs whenever the
    column is materialised (a write, a collect); it is not a separate pass.
    """
    required = set(columns)
    return df.select(
        *[
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NOT NULL violated: {table}.{c}")))
            .otherwise(F.col(c))
            .alias(c)
            if c in required
            else F.col(c)
            for c in df.columns
        ]
    )


def null_violation_count(df: DataFrame, columns: Sequence[str]):
    """Column expression counting rows with a null in any of ``columns``."""
    if not columns:
        return F.lit(0).cast("long")
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return F.count_if(any_null).cast("long")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values found in two or more rows, with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def table_audit(df: DataFrame, table: str, required: Sequence[str], key: str) -> DataFrame:
    """One row: table name, rows, rows breaking NOT NULL, and the number of
    distinct non-null key values found in more than one row.

    A two-level aggregate: per key value (partially aggregated map-side, so a
    very frequent key costs one row per task), then over those groups.
    """
    per_key = df.groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"),
        null_violation_count(df, required).alias("_nulls"),
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_violations"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).cast("long").alias("duplicate_keys"),
    ).select(F.lit(table).alias("table_name"), "row_count", "null_violations", "duplicate_keys")
