"""Token totals by source, language and tokenizer, kept up to date by changes.

Totals add up, so a batch of changes is stored as what it adds: an inserted
document counts +1 and its tokens, a deleted one -1 and minus its tokens, a
revised one the difference between its new and old count. The totals are the
sum of all batches, and no document is ever counted again.

A batch is written under a temporary name and then renamed to its own, in one
step that fails if that name is taken. A batch that is sent again therefore
adds nothing, and one that stopped midway was never there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.tokenizing import encoder
from playstar.session import new_run_id

KEYS = ["source", "lang", "tokenizer"]
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (``version``) and tokens, for each row
    of ``docs``; null and empty texts have none. Other columns are ignored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            texts, tokens = batch.column(3).to_pylist(), []
            for i in range(0, len(texts), 256):
                tokens += [len(ids) // 4 for ids in own.encode([t or "" for t in texts[i : i + 256]])]
            kept = [batch.column(i) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(tokens, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(
        count, "doc_id long, source string, lang string, tokens long"
    )
    return counted.withColumn("tokenizer", F.lit(version))


def _files(spark: SparkSession, path: str):
    """Hadoop's view of the store's file system, which renames in one step."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    at = hadoop.Path(path)
    return hadoop, hadoop.FileContext.getFileContext(at.toUri(), spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop, files = _files(spark, path)
    return files.util().exists(hadoop.Path(path))


def signed_deltas(changes: DataFrame) -> DataFrame:
    """What ``changes`` add to the totals, by key. ``change`` is insert,
    delete or revise; ``tokens`` is the document's count after an insert or
    revision and before a delete; ``old_tokens`` is its count before a
    revision. Missing counts are 0, missing key values are a key of their own."""
    change, tokens = F.col("change"), F.coalesce("tokens", F.lit(0))
    known = change.isin("insert", "delete", "revise") & change.isNotNull()
    sign = F.when(change == "insert", 1).when(change == "delete", -1).when(change == "revise", 0)
    sign = F.when(F.coalesce(known, F.lit(False)), sign).otherwise(
        F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(change, F.lit("null")))).cast("int")
    )
    added = F.when(change == "revise", tokens - F.coalesce("old_tokens", F.lit(0))).otherwise(sign * tokens)
    return changes.groupBy(*KEYS).agg(F.sum(sign).alias("documents"), F.sum(added).alias("tokens"))


def commit_changes(changes: DataFrame, store: str, batch: str) -> bool:
    """Add ``changes`` to the totals in the folder ``store`` as the batch
    named ``batch``. Returns False, and does nothing, if it is there already."""
    spark = changes.sparkSession
    final = f"{store}/batches/{batch}"
    if _exists(spark, final):
        return False
    staged = f"{store}/staged/{batch}-{new_run_id()}"
    # A row for each source, language and tokenizer version.
    signed_deltas(changes).select(*KEYS, "documents", "tokens").coalesce(1).write.parquet(staged)
    hadoop, files = _files(spark, store)
    files.mkdir(hadoop.Path(f"{store}/batches"), None, True)
    rename = spark._jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    try:
        files.rename(hadoop.Path(staged), hadoop.Path(final), options)
    except Exception:
        if _exists(spark, final):  # another run of the same batch was faster
            return False
        raise
    return True


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version. Keys
    whose documents are all deleted are left out."""
    if not _exists(spark, f"{store}/batches"):
        return spark.createDataFrame([], _DELTAS)
    deltas = spark.read.schema(_DELTAS).parquet(f"{store}/batches/*")
    totals = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")
