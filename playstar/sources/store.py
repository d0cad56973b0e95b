"""Parquet tables in a catalog database, replaced whole or appended to.

What readers see under a table's name is a view of one stored table, which
Spark's catalog manages. A write goes to a new stored table, and only after
every table of a step is written completely do the views move to them; then
the old ones are dropped, and Spark removes their data. A run that stops
part-way therefore leaves the published tables as they were, and the next one
replaces them whole: nothing is doubled, and what the stopped run stored is
dropped too, whichever session wrote it.

One job at a time may write to a database. Don't keep DataFrames that read a
table while it is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.schemas import TableSpec
from playstar.session import new_run_id, warehouse_dir


class TableStore:
    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or f"{warehouse_dir(spark)}/{database}.db").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def stored(self, name: str) -> list[str]:
        """The stored tables of ``name``, the newest last: the published one,
        and what a stopped run may have left."""
        found = self.spark.sql(f"SHOW TABLES IN `{self.database}` LIKE '{name}__*'").collect()
        return sorted(r.tableName for r in found)

    def stage(
        self,
        name: str,
        df: DataFrame,
        run_id: str,
        sort_key: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Store rows for ``name`` without publishing them; returns the stored
        table's name. ``sort_key`` stores the rows clustered: range partitions
        written in key order, sorted inside each file, so readers skip row
        groups by min/max."""
        stored = f"{name}__{re.sub(r'[^0-9a-z]', '_', run_id.lower())}"
        out = df
        if sort_key is not None:
            key = F.col(sort_key).asc_nulls_first()
            out = df.repartitionByRange(key).sortWithinPartitions(*partition_by, key)
        writer = out.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(stored))
        return stored

    def publish(self, name: str, stored: str, columns: Sequence[str] | None = None, where: str = "true") -> None:
        """Let ``name`` show a stored table: all of it, or some columns and rows."""
        shown = ", ".join(f"`{c}`" for c in columns) if columns else "*"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT {shown} FROM {self.qualified(stored)} WHERE {where}"
        )

    def drop_stored(self, name: str, keep: str | None = None) -> None:
        """Drop the stored tables of ``name`` with their data, but ``keep``."""
        for stored in self.stored(name):
            if stored != keep:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(stored)}")

    def replace(self, tables: dict[str, DataFrame], sort_keys: dict[str, str] | None = None,
                run_id: str | None = None) -> None:
        """Write every table completely, then publish all of them.

        The tables are independent, so their writes are submitted as
        concurrent Spark jobs; the first failure is raised after all writes
        have finished, and then nothing is published."""
        run_id = run_id or new_run_id()
        sort_keys = sort_keys or {}
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {
                n: pool.submit(self.stage, n, df, run_id, sort_keys.get(n)) for n, df in tables.items()
            }
        failed = [f.exception() for f in futures.values() if f.exception()]
        if failed:
            for future in futures.values():
                if not future.exception():
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(future.result())}")
            raise failed[0]
        for name, future in futures.items():
            self.publish(name, future.result())
        for name, future in futures.items():
            self.drop_stored(name, keep=future.result())

    def overwrite_parts(self, stored: str, rows: DataFrame, part: str) -> None:
        """Replace the partitions of a stored table that occur in ``rows``,
        which may be read from it. Spark writes the new files aside and removes
        the old ones when all are there."""
        place = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(stored)}").where("col_name = 'Location'").first()
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(part).parquet(place.data_type)
        self.spark.catalog.refreshTable(f"{self.database}.{stored}")

    # ---- table lifecycle -------------------------------------------------

    def create_tables(self, specs: Iterable[TableSpec]) -> list[str]:
        """Create each table empty, with its declared schema, unless it
        already exists; existing tables are left alone. Returns the names
        created."""
        missing = [s for s in specs if not self.exists(s.name)]
        self.replace({s.name: self.spark.createDataFrame([], s.schema) for s in missing})
        return [s.name for s in missing]

    def drop_tables(self, names: Iterable[str]) -> None:
        """Remove the tables and their data, whichever session wrote it;
        missing ones are ignored."""
        for name in names:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
            self.drop_stored(name)

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to a table by column position, as an INSERT without
        a column list does: the i-th result column fills the i-th table
        column. Existing rows are not consulted, so repeating an insert
        repeats its rows."""
        if len(df.columns) != len(spec.columns):
            raise ValueError(f"{spec.name} has {len(spec.columns)} columns, the rows have {len(df.columns)}")
        self.create_tables([spec])
        positional = df.toDF(*spec.columns).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        )
        positional.write.insertInto(self.qualified(self.stored(spec.name)[-1]))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """(table_name, row_count) of published tables, as one union of
        per-table counts (Parquet answers these from file footers)."""
        parts = [
            self.read(n).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .select(F.lit(n).alias("table_name"), "row_count")
            for n in names
        ]
        return reduce(DataFrame.unionByName, parts)
