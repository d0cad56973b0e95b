"""Physical-plan checks: work stays in the JVM, and filters and column
pruning reach the Parquet scans."""

import os

import pytest

from playstar import jobs
from playstar.operators import keys
from playstar.plans import provenance

PURE_JVM = [
    "build_songplays", "build_users", "build_time", "top_songs", "plays_by_hour", "daily_active_users",
    "session_summary", "unmatched_plays", "catalog_match_rate_daily", "dedup_log_events",
    "load_audit_by_file", "catalog_artist_stats", "approx_distinct_listeners_per_song",
]

PLAY_FILTERED = ["build_users", "build_time", "songplays_rows", "plays_by_hour", "unmatched_plays",
                 "catalog_match_rate_daily", "approx_distinct_listeners_per_song"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JVM)
def test_no_python_evaluation(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", PLAY_FILTERED)
def test_page_filter_reaches_the_scan(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "EqualTo(page,NextSong)" in plan


def test_catalog_reports_read_only_needed_columns(spark, folder):
    plan = _plan(jobs.catalog_songs_by_decade(spark, folder))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<artist_id:string,song_id:string,year:bigint>"


def test_normalised_match_uses_only_vectorised_python(spark, folder):
    plan = _plan(jobs.normalized_catalog_match(spark, folder))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_matching_holds_songs_not_plays(spark, folder):
    """The plays of a very popular song meet in one task, which must not sort them or look for duplicates."""
    plan = jobs.songplays_rows(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    above_join = plan.split("ShuffledHashJoin")[0]
    assert above_join.rindex("HashAggregate") < above_join.rindex("REPARTITION_BY_COL")


def test_duplicates_are_removed_in_the_ranges_that_number_them(spark, folder, monkeypatch):
    """One shuffle of the matched plays serves both, and no task builds a table of its rows."""
    plans, cut_lineage = [], keys.cut_lineage
    monkeypatch.setattr(keys, "cut_lineage", lambda df: plans.append(_plan(df)) or cut_lineage(df))
    jobs.build_songplays(spark, folder)
    assert plans[0].count("REPARTITION_BY_COL") == 1 and "HashAggregate" not in plans[0]


def test_songs_and_artists_meet_the_fact_last(spark, folder):
    """An artist may have many records: the rows they give must not be shuffled for another dimension."""
    plan = jobs.songplays_enriched(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    top_join = next(line for line in plan.splitlines() if "Join " in line)
    assert "song_id" in top_join and "artist_id" in top_join


def _parses(df):
    """How often the plan of ``df`` parses a text."""
    plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
    return plan.count("parse_json") + plan.count("parsejson")


def test_rejected_lines_are_counted_from_one_parse(spark, folder):
    assert _parses(jobs.quarantine_reason_counts(spark, folder)) == 2  # log lines and song files


def test_traced_lines_are_parsed_once(spark, folder, monkeypatch):
    written, cut_lineage = [], provenance.cut_lineage
    monkeypatch.setattr(provenance, "cut_lineage", lambda df: written.append(_parses(df)) or cut_lineage(df))
    jobs.trace_songplays_to_lines(spark, folder)
    assert sum(written) == 2  # log lines and song files
