"""From raw documents to training sequences.

Toxic documents go, one document of each near-duplicate group stays,
documents that hold benchmark items go, and the rest is packed into sequences.
Each stage takes (spark, docs, data_dir) and returns the documents it keeps
with all their columns; the last returns the packed pieces.

Stages judge rows, not ids: rows that share a doc_id or lack one are kept or
dropped each by its own text. Null and empty texts are neither toxic nor
leaks, and are copies of each other. No documents give none.

Word caches are smaller than usual, since the same workers serve all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.decontamination import find_leaks
from playstar.llm.packing import pack_documents
from playstar.llm.simhash import near_duplicate_groups
from playstar.llm.tokenizing import tokenizer_path
from playstar.llm.toxicity import fit_toxicity, toxicity_of
from playstar.session import cut_lineage
from playstar.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    toxic = toxicity_of("text", model, spark)["score"] >= 0.5
    return docs.where(~toxic)


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, written so that it stays."""
    key = f"{max(docs.columns, key=len)}_row"  # longer than any column there
    return cut_lineage(docs.withColumn(key, F.monotonically_increasing_id())), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    keys = cut_lineage(dropped.select(F.col("doc_id").alias(key)).distinct())
    return docs.join(keys, key, "left_anti").drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group."""
    rows, key = _with_row_key(docs)
    groups = near_duplicate_groups(rows.select(F.col(key).alias("doc_id"), "text"), shingle_words=4, radius=4)
    return _without(rows, key, groups.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    rows, key = _with_row_key(docs)
    texts = rows.select(F.col(key).alias("doc_id"), "text")
    leaks = find_leaks(texts, read_table(spark, data_dir, "benchmark"), cached_words=300_000)
    return _without(rows, key, leaks)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their ids and places in sequences of 2048."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=2048, cached_words=400_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents table, each written before the
    next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
