"""The corpus pipeline's stages on rows made up for the test: shared and
missing ids, clashing columns and empty tables."""

import corpus_pipeline
from playstar.sources.tables import read_table

SCHEMA = "doc_id long, text string, id long, row string"
A, B = ("river stone under old bridge where people meet at night " * 5, "some other words about quite a different thing here " * 5)


def test_one_row_of_each_group_stays(spark, small_dir):
    docs = spark.createDataFrame([(1, A, 0, "x"), (1, A, 0, "x"), (2, B, 0, "x"), (2, A, 0, "x"), (None, B, 0, "x"), (3, None, 0, "x")], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert sorted(str(r.text) for r in kept.collect()) == sorted([A, B, "None"])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), small_dir).count() == 0


def test_only_rows_with_leaks_go(spark, small_dir):
    item = read_table(spark, small_dir, "benchmark").where("length(text) > 100").orderBy("item_id").first().text
    docs = spark.createDataFrame([(1, f"{A} {item} {B}", 0, "x"), (1, A, 0, "x"), (None, item, 0, "x"), (None, B, 0, "x")], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, small_dir)
    assert sorted(r.text for r in kept.collect()) == sorted([A, B])


def test_all_stages_on_odd_rows(spark, small_dir):
    docs = spark.createDataFrame([(1, A, 0, "x"), (None, None, None, None), (2, "", 0, "x")], SCHEMA)
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, small_dir)
        assert rows.count() in (0, 2)
