"""Reading the input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the table, usable as a streaming file
    source (which needs a folder or a pattern, not a single file)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table; projections and filters applied later reach the
    Parquet reader (column pruning, pushed filters, row-group skipping)."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when ``df`` has fewer partitions
    than the cluster has cores; otherwise return it unchanged. Worth it only
    before CPU-heavy per-row work such as JSON parsing: for light work the
    extra exchange costs more than the parallelism gains."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded activity-log rows, one per log line, with the file they came from."""
    return read_table(spark, data_dir, "listen_events")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded song metadata, one row per song file, with the file path."""
    return read_table(spark, data_dir, "song_catalog")


def raw_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity-log lines: (source_file, line_no, line)."""
    return read_table(spark, data_dir, "raw_log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files: (path, body)."""
    return read_table(spark, data_dir, "song_files")


def json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log load's path mapping: (col_pos, json_path)."""
    return read_table(spark, data_dir, "json_paths")
