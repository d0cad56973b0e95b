"""Session settings and shared storage locations.

Jobs never pick a machine-local folder: lineage cuts go to the cluster's
``spark.checkpoint.dir`` and written tables below the warehouse directory,
both read from the session.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# shuffle partition counts at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Jobs build wide expressions column by column; capturing a Python call
    # site for every Column operation costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "playstar", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Root for tables the jobs write: ``playstar.warehouse.dir`` if set,
    otherwise Spark's own warehouse directory."""
    root = spark.conf.get("playstar.warehouse.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder below the warehouse directory is
    used, so checkpoints still land on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_SESSION_TAG: str | None = None
_counter = itertools.count()


def cut_lineage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write the rows as a Parquet table below the shared checkpoint folder
    and read them back: later plans start from that scan (with its file
    statistics), and a lost executor costs a re-read of the written files,
    not a recomputation of everything before. With ``partition_by`` each value
    of those columns has its own folder, which a filter on them then reads
    alone."""
    path = _new_checkpoint(df.sparkSession)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage_in_buckets(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """``cut_lineage`` with the rows stored in buckets by a hash of ``column``:
    tables with as many buckets are joined on it without a shuffle."""
    spark = df.sparkSession
    path = _new_checkpoint(spark)
    # Only the catalog knows about buckets. The plan keeps what it said, so the
    # name can go at once; the files stay, as those of other lineage cuts do.
    name = re.sub("[^0-9a-z]", "_", "_".join(path.lower().split("/")[-2:]))
    df.write.bucketBy(buckets, column).format("parquet").option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE `{name}`")
    return stored


def _new_checkpoint(spark: SparkSession) -> str:
    global _SESSION_TAG
    if _SESSION_TAG is None:
        _SESSION_TAG = new_run_id()
    return f"{checkpoint_dir(spark).rstrip('/')}/playstar-{_SESSION_TAG}/t{next(_counter):06d}"


def new_run_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def partitioned_by_range(df: DataFrame, keys: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` in partitions of consecutive ranges of ``keys``.

    Spark starts from ``spark.sql.adaptive.coalescePartitions
    .initialPartitionNum`` (or ``spark.sql.shuffle.partitions``) ranges and
    merges neighbours that are small; set it high on large clusters.
    ``num_partitions``, or the session setting ``playstar.range.partitions``,
    fixes the number instead."""
    n = num_partitions or df.sparkSession.conf.get("playstar.range.partitions", None)
    return df.repartitionByRange(int(n), *keys) if n else df.repartitionByRange(*keys)


def range_partitioned(df: DataFrame, keys: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """``partitioned_by_range``, each partition sorted on ``keys``."""
    return partitioned_by_range(df, keys, num_partitions).sortWithinPartitions(*keys)
