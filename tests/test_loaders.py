"""The JSON loaders compared with a plain-Python reading of the same raw
lines and files, line by line (json module, exact decimals)."""

import decimal
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, rows_of
from playstar import jobs, schemas as S
from playstar.sources import json_records as J

WHOLE = re.compile(r"-?[0-9]+")
NUMBER = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?")
FIVE = decimal.Decimal("0.00001")


class Bad(Exception):
    pass


def convert(value, dtype):
    if dtype == "string":
        if value is None or isinstance(value, str):
            return value
        if isinstance(value, bool):
            return "true" if value else "false"
        return str(value)
    if value is None or value == "":
        return None
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        raise Bad()
    text = value if isinstance(value, str) else str(value)
    if dtype in ("int", "bigint"):
        if isinstance(value, decimal.Decimal) or not WHOLE.fullmatch(text):
            raise Bad()
        n = int(text)
        lo, hi = (-(2**31), 2**31 - 1) if dtype == "int" else (-(2**63), 2**63 - 1)
        if not lo <= n <= hi:
            raise Bad()
        return n
    if not NUMBER.fullmatch(text):
        raise Bad()
    d = decimal.Decimal(text).quantize(FIVE, rounding=decimal.ROUND_HALF_UP)
    if abs(d) >= decimal.Decimal(10) ** 13:
        raise Bad()
    return float(d)


def load(text, keys, spec, skip_blank):
    if text is None or text.strip(" \t\r\n\f\v") == "":
        if skip_blank:
            return "skipped", None, None
        return "rejected", "malformed", None
    try:
        obj = json.loads(text, parse_float=decimal.Decimal)
    except ValueError:
        return "rejected", "malformed", None
    if not isinstance(obj, dict):
        return "rejected", "malformed", None
    raw = {c: obj.get(k) if k is not None else None for c, k in keys.items()}
    kinds = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
    if any(raw[c] is None or raw[c] == "" and kinds[c] != "string" for c in spec.required):
        return "rejected", "missing_required", None
    try:
        row = tuple(convert(raw[f.name], f.dataType.simpleString()) for f in spec.schema.fields)
    except Bad:
        return "rejected", "bad_value", None
    return "loaded", None, row


def _paths(folder):
    t = pq.read_table(os.path.join(folder, "json_paths.parquet")).to_pylist()
    by_pos = {r["col_pos"]: re.fullmatch(r"\$\['(.*)'\]", r["json_path"]).group(1) for r in t}
    return {f.name: by_pos.get(i + 1) for i, f in enumerate(S.STAGING_EVENTS.schema.fields)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _expected_events(folder):
    keys = _paths(folder)
    lines = pq.read_table(os.path.join(folder, "raw_log_lines.parquet")).to_pylist()
    out = {"loaded": [], "rejected": [], "skipped": 0}
    for r in lines:
        status, reason, row = load(r["line"], keys, S.STAGING_EVENTS, skip_blank=True)
        if status == "loaded":
            out["loaded"].append(row)
        elif status == "rejected":
            out["rejected"].append((r["source_file"], r["line_no"], reason, r["line"]))
        else:
            out["skipped"] += 1
    return out


def test_staging_events_match_python(spark, folder):
    want = _expected_events(folder)
    assert_same_rows(rows_of(jobs.load_staging_events(spark, folder)), want["loaded"])


def test_quarantine_matches_python(spark, folder):
    want = _expected_events(folder)
    assert_same_rows(rows_of(jobs.quarantine_rejected_log_lines(spark, folder)), want["rejected"])


def test_staging_songs_match_python(spark, folder):
    keys = {f.name: f.name for f in S.STAGING_SONGS.schema.fields}
    files = pq.read_table(os.path.join(folder, "song_files.parquet")).to_pylist()
    want = []
    for r in files:
        status, _, row = load(r["body"], keys, S.STAGING_SONGS, skip_blank=False)
        if status == "loaded":
            want.append(row)
    assert_same_rows(rows_of(jobs.load_staging_songs(spark, folder)), want)


def test_load_counts_add_up(spark, folder):
    want = _expected_events(folder)
    counts = {r["table_name"]: r for r in jobs.load_staging(spark, folder).collect()}
    ev = counts["staging_events"]
    assert (ev["loaded_rows"], ev["rejected_rows"], ev["skipped_rows"]) == (
        len(want["loaded"]), len(want["rejected"]), want["skipped"])
    total_files = pq.read_metadata(os.path.join(folder, "song_files.parquet")).num_rows
    so = counts["staging_songs"]
    assert so["loaded_rows"] + so["rejected_rows"] == total_files and so["skipped_rows"] == 0


# Made-up lines and files for the test.
LINE = '{"sessionId":1,"ts":2,"userId":"39"}'


@pytest.mark.parametrize("line, status", [
    (LINE, "loaded"),
    (f"  {LINE} ", "loaded"),
    (LINE + LINE, "rejected"),
    (f"{LINE},{LINE}", "rejected"),
    (f'{LINE},"#end#"', "rejected"),
    (LINE + " junk }", "rejected"),
    (LINE[:-1], "rejected"),
    (f"[{LINE}]", "rejected"),
    (LINE.replace("39", "39\\n"), "rejected"),
    (LINE.replace('"ts":2', '"ts":""'), "rejected"),
])
def test_a_line_is_one_object_of_right_values(spark, line, status):
    mapping = J.FieldMapping.by_name(S.STAGING_EVENTS)
    rows = spark.createDataFrame([("f", 1, line)], "source_file string, line_no long, line string")
    assert J.parse_log_lines(rows, mapping).first()[J.STATUS] == status


@pytest.mark.parametrize("body, status", [
    ('{"song_id":"","year":2000}', "loaded"),
    ('{"song_id":null}', "rejected"),
    ('{"song_id":"S"}{"song_id":"S"}', "rejected"),
    ('{"song_id":"S"} junk }', "rejected"),
    ('{"song_id":"S","year":"2000\\n"}', "rejected"),
])
def test_a_song_file_is_one_object_of_right_values(spark, body, status):
    rows = spark.createDataFrame([("f", body)], "path string, body string")
    assert J.parse_song_files(rows).first()[J.STATUS] == status
