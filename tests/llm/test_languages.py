"""Language by compression: held-out accuracy, and odd texts."""

from playstar.llm.languages import LanguageModel, fit_languages, identify_languages
from playstar.sources.tables import read_table
from pyspark.sql import functions as F


def test_held_out_accuracy(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").where("lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.where(held_out), fit_languages(docs.where(~held_out)))
    n, right, sure, sure_right = found.join(docs.select("doc_id", F.col("lang").alias("true")), "doc_id").agg(
        F.count("*"), F.sum((F.col("lang") == F.col("true")).cast("int")),
        F.sum((~F.col("rejected")).cast("int")), F.sum((~F.col("rejected") & (F.col("lang") == F.col("true"))).cast("int")),
    ).first()
    assert right / n > 0.97
    assert sure / n > 0.9 and sure_right / sure >= right / n


def test_odd_texts(spark):
    model = LanguageModel({"xx": b"some words of one language and more words", "yy": b"einige andere sind hier zu finden"})
    texts = [(1, None), (2, ""), (3, "123 !?"), (4, "words of one language"), (5, "andere sind hier " * 50_000), (None, "q")]
    rows = spark.createDataFrame([(i, t, "zz") for i, t in texts], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(rows, model).collect()}
    assert {i: got[i].lang for i in (1, 2, 3, 4, 5)} == {1: "und", 2: "und", 3: "und", 4: "xx", 5: "yy"}
    assert got[1].score == 0 and got[5].score > 0.99 and not got[5].rejected
    assert got[None].lang == "xx" and got[None].rejected  # a tie: the more common language
    empty = fit_languages(rows.limit(0))
    assert {r.lang for r in identify_languages(rows, empty).collect()} == {"und"}
