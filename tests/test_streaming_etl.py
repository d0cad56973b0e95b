"""The streamed load job equals the whole job run once, whatever the order of
files and wherever it stopped."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from helpers import rows_of
from playstar import jobs
from playstar.plans import etl
from playstar.sources import tables as src
from playstar.sources.store import TableStore


def _write(root, files):
    for name, text in files:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)


def _source_files(folder):
    """The log files and the song files of a data folder, with their texts."""
    lines = defaultdict(list)
    for r in pq.read_table(f"{folder}/raw_log_lines.parquet").to_pylist():
        lines[r["source_file"]].append((r["line_no"], r["line"]))
    logs = [(name, "\n".join(text for _, text in sorted(own))) for name, own in sorted(lines.items())]
    songs = pq.read_table(f"{folder}/song_files.parquet").to_pylist()
    return logs, sorted((r["path"], r["body"]) for r in songs)


@pytest.fixture(scope="module")
def whole_job(spark, small_dir):
    """All tables of one run over everything, the fact without its ids."""
    store = TableStore(spark, "streamed_equals")
    etl.run_etl(store, src.raw_log_lines(spark, small_dir), src.json_paths(spark, small_dir),
                src.song_files(spark, small_dir))
    names = (*etl.ALL_NAMES, etl.EVENTS_QUARANTINE, etl.SONGS_QUARANTINE)
    return {n: rows_of(store.read(n).drop("songplay_id")) for n in names}


def test_empty_folders_give_empty_tables(spark, small_dir, scratch_dir):
    for folder in ("log_data", "song_data"):
        os.makedirs(f"{scratch_dir}/{folder}")
    counts = jobs.stream_etl(spark, f"{scratch_dir}/log_data", f"{scratch_dir}/song_data",
                             src.json_paths(spark, small_dir), f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint")
    assert {r[0]: r[1] for r in counts.collect()} == dict.fromkeys(etl.ALL_NAMES, 0)


def test_many_small_files_share_a_batch(spark, small_dir, scratch_dir):
    _write(scratch_dir, [("log_data/day.json", "")] + [(f"song_data/{i}.json", "{}") for i in range(1001)])
    jobs.stream_etl(spark, f"{scratch_dir}/log_data", f"{scratch_dir}/song_data", src.json_paths(spark, small_dir),
                    f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint")
    assert [n for n in os.listdir(f"{scratch_dir}/tables/loaded_batches") if n.startswith("batch=")] == ["batch=0"]
