"""The operators applied to whole tables: each function takes a session and
the folder of the tables (documents, pages, benchmark, labels, ...)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.decontamination import find_leaks
from playstar.llm.languages import fit_languages, identify_languages
from playstar.llm.licences import scan_licences
from playstar.llm.packing import pack_documents
from playstar.llm.resampling import resample
from playstar.llm.simhash import near_duplicate_groups
from playstar.llm.syncmers import as_text, likeness, sketch, with_anchors, with_next
from playstar.llm.token_files import read_token_files, write_token_files
from playstar.llm.tokenizing import tokenizer_path
from playstar.llm.toxicity import fit_toxicity, score_toxicity
from playstar.llm.url_filter import Rule, judge_urls
from playstar.llm.vector_codes import compress_vectors
from playstar.session import checkpoint_dir, cut_lineage, new_run_id
from playstar.sources.tables import read_table


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back: per
    document its place among all ids, its length and a checksum."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{new_run_id()}"
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids: per piece its place and
    a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=2048)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: per document its fingerprint (16
    hex digits) and the smallest doc_id of its group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _held_out(doc_id: str, of: int = 5, rest: int = 0) -> Column:
    """One in ``of`` documents, whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % of == rest, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted to the labels that are
    not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~_held_out("doc_id"))))
    return scores.select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("offending").alias("offending_sentences"),
    )


URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


JUDGED_URLS_SQL = r"""
with parts as (
    select page_id,
        coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') as host,
        coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') as path
    from pages),
rules(rule_host, rule_path, verdict) as (values
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block'))
select page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) as rule,
    coalesce(arg_max(verdict, length(rule_host || rule_path)), 'allow') as verdict
from parts left join rules
    on (host = rule_host or ends_with(host, '.' || rule_host)) and starts_with(path, rule_path)
group by all
"""


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, in which the
    start of the next document replaces the last third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - cut), F.substr("next_text", F.lit(1), cut))
    # Anchors take more room than text, so they are found after the documents have moved.
    changed = with_next(docs, ["text"]).withColumn("edited", edited).withColumn("n_chars", n.cast("long"))
    for text, name in (("text", "sketch"), ("next_text", "next_sketch"), ("edited", "edited_sketch")):
        changed = with_anchors(changed, text, "anchors").withColumn(name, sketch("anchors")).drop("anchors")
    return changed.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"),
        as_text("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"),
        likeness("sketch", "next_sketch").alias("near_next"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states, with the sentences found."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents with at least 20 words, drawn by their
    likeness to the benchmark texts."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    drawn = resample(docs, target, run=1, buckets=10_000, min_words=20, percent=10, seed="2024")
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors (also summed per label; null if
    the sum has no place in a long), and a checksum of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"), keep=["label"], scale=4096)
    coded = cut_lineage(coded)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by dictionaries made from documents
    that are not held out."""
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out("doc_id", of=4, rest=2)
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")
