"""Typed loading of JSON text into the staging tables.

Each input row holds the text of one record (a log line, or a whole song
file). The text is parsed once into a VARIANT, each column's value is read at
its JSON path as text and converted strictly to the column type
(``functions.coerce``). A row is then

* ``skipped`` - a blank line, when blanks are allowed (log files);
* ``rejected`` with reason ``malformed`` - not one JSON object;
* ``rejected`` with reason ``missing_required`` - a required value is absent,
  JSON null or '';
* ``rejected`` with reason ``bad_value`` - some value can't be converted;
* ``loaded`` otherwise.

Everything runs as built-in expressions inside whole-stage code generation;
no row goes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar import schemas as S
from playstar.functions.coerce import convert, is_empty
from playstar.functions.timefns import millis_to_timestamp
from playstar.sources.tables import spread_for_cpu

LOADED, REJECTED, SKIPPED = "loaded", "rejected", "skipped"
STATUS, REASON = "_status", "_reason"

_BLANK = r"^\s*$"
_OBJECT_START = r"^\s*\{"


@dataclass(frozen=True)
class FieldMapping:
    """Where each staging column comes from: (column, type, JSON path)."""

    fields: tuple[tuple[str, T.DataType, str | None], ...]
    required: tuple[str, ...]

    @staticmethod
    def by_name(spec: S.TableSpec) -> "FieldMapping":
        """Keys matched to column names exactly (case counts)."""
        return FieldMapping(
            tuple((f.name, f.dataType, _key_path(f.name)) for f in spec.schema.fields),
            spec.required,
        )

    @staticmethod
    def by_position(spec: S.TableSpec, paths: dict[int, str]) -> "FieldMapping":
        """The n-th staging column takes the value at the path with position
        n (1-based); a position without a path gives a null column."""
        return FieldMapping(
            tuple((f.name, f.dataType, paths.get(i + 1)) for i, f in enumerate(spec.schema.fields)),
            spec.required,
        )


def _key_path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def json_path_mapping(json_paths: DataFrame, spec: S.TableSpec = S.STAGING_EVENTS) -> FieldMapping:
    """Read the path-mapping table (col_pos, json_path).

    The mapping describes the staging table's columns, so its size is bounded
    by the column count; that bound is checked before the rows are brought to
    the driver to become part of the query plan.
    """
    limit = len(spec.columns)
    rows = (
        json_paths.where(F.col("col_pos").between(1, limit))
        .select("col_pos", "json_path")
        .limit(limit + 1)
        .collect()
    )
    paths: dict[int, str] = {}
    for r in rows:
        if r["col_pos"] in paths:
            raise ValueError(f"json path mapping repeats position {r['col_pos']}")
        paths[int(r["col_pos"])] = r["json_path"]
    return FieldMapping.by_position(spec, paths)


_END = "#end#"


def _listed(text: Column) -> Column:
    """The text as the first element of a JSON list that an end mark closes.
    Text after the object, a second object included, then either breaks the
    list or stands where the mark should be."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _single_object(text: Column, listed: Column) -> Column:
    """Whether the text is exactly one JSON object."""
    marked = F.coalesce(F.try_variant_get(listed, "$[1]", "string") == _END, F.lit(False))
    return marked & F.try_variant_get(listed, "$[2]", "variant").isNull() & text.rlike(_OBJECT_START)


def parse_records(
    records: DataFrame,
    text_col: str,
    mapping: FieldMapping,
    skip_blank: bool,
    ts_as_timestamp: bool = False,
) -> DataFrame:
    """Parse and type every record; returns the input columns, the typed
    staging columns, and the ``_status`` / ``_reason`` of each row."""
    if not records.isStreaming:
        records = spread_for_cpu(records)
    text = F.col(text_col)
    raw_names = [f"_raw_{i}" for i in range(len(mapping.fields))]
    raws = [
        (F.try_variant_get(F.col("_v"), path, "string") if path else F.lit(None).cast("string")).alias(n)
        for n, (_, _, path) in zip(raw_names, mapping.fields)
    ]
    # A JSON number keeps its kind in the VARIANT: every whole number that
    # fits a long is stored as BIGINT, so a DECIMAL or DOUBLE under an integer
    # column was written with a fraction or an exponent (12.0, 1e3) or is out
    # of range, and is rejected even though its text may read as whole.
    kinds = [
        (F.schema_of_variant(F.try_variant_get(F.col("_v"), path, "variant"))
         .rlike("^(DECIMAL|DOUBLE|FLOAT)")).alias(f"_frac_{i}")
        for i, (_, dtype, path) in enumerate(mapping.fields)
        if path and isinstance(dtype, (T.IntegerType, T.LongType))
    ]
    blank = text.isNull() | text.rlike(_BLANK)
    listed = F.col("_listed")
    stage1 = records.select("*", _listed(text).alias("_listed")).select(
        *records.columns,
        blank.alias("_blank"),
        _single_object(text, listed).alias("_object"),
        F.try_variant_get(listed, "$[0]", "variant").alias("_v"),
    ).select("*", *raws, *kinds)
    with_kind = {c.split("_frac_")[1] for c in stage1.columns if c.startswith("_frac_")}

    typed: list[Column] = []
    bad_any: Column = F.lit(False)
    missing_any: Column = F.lit(False)
    for i, (raw_name, (name, dtype, _)) in enumerate(zip(raw_names, mapping.fields)):
        raw = F.col(raw_name)
        value, bad = convert(raw, dtype)
        if str(i) in with_kind:
            fraction = F.coalesce(F.col(f"_frac_{i}"), F.lit(False))
            value = F.when(~fraction, value)
            bad = bad | fraction
        if name in mapping.required:
            # An empty text is a value of a text column, but no number.
            missing_any = missing_any | (raw.isNull() if isinstance(dtype, T.StringType) else is_empty(raw))
        bad_any = bad_any | bad
        if ts_as_timestamp and name == "ts":
            value = millis_to_timestamp(value)
        typed.append(value.alias(name))

    status = (
        F.when(F.col("_blank") & F.lit(skip_blank), F.lit(SKIPPED))
        .when(~F.col("_object") | missing_any | bad_any, F.lit(REJECTED))
        .otherwise(F.lit(LOADED))
    )
    reason = (
        F.when(F.col("_blank") & F.lit(skip_blank), F.lit(None).cast("string"))
        .when(~F.col("_object"), F.lit("malformed"))
        .when(missing_any, F.lit("missing_required"))
        .when(bad_any, F.lit("bad_value"))
    )
    return stage1.select(*records.columns, *typed, status.alias(STATUS), reason.alias(REASON))


def loaded_rows(parsed: DataFrame, spec: S.TableSpec, *keep: str) -> DataFrame:
    """The typed rows, with the input columns ``keep`` behind them."""
    return parsed.where(F.col(STATUS) == LOADED).select(*spec.columns, *keep)


def rejected_rows(parsed: DataFrame, id_cols: Sequence[str], text_col: str) -> DataFrame:
    return parsed.where(F.col(STATUS) == REJECTED).select(
        *id_cols, F.col(REASON).alias("reason"), F.col(text_col)
    )


# --------------------------------------------------------------------------
# The two sources of the job
# --------------------------------------------------------------------------

def parse_log_lines(raw_lines: DataFrame, mapping: FieldMapping, ts_as_timestamp: bool = False) -> DataFrame:
    """Log lines (source_file, line_no, line) through the path mapping; blank
    lines are skipped."""
    return parse_records(raw_lines, "line", mapping, skip_blank=True, ts_as_timestamp=ts_as_timestamp)


def parse_song_files(files: DataFrame) -> DataFrame:
    """Song files (path, body), keys matched to column names; a body may
    span several lines. A blank body is malformed."""
    return parse_records(files, "body", FieldMapping.by_name(S.STAGING_SONGS), skip_blank=False)


def null_required_counts(parsed: DataFrame, mapping: FieldMapping, table: str) -> DataFrame:
    """For each required column, the parsed records (one JSON object) where
    the value is absent or JSON null, and how many were parsed."""
    raw_names = {name: f"_raw_{i}" for i, (name, _, _) in enumerate(mapping.fields)}
    objects = parsed.where(F.col("_object"))
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(F.col(raw_names[c]).isNull()).alias(c) for c in mapping.required
    ]
    totals = objects.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in mapping.required)
    return totals.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(mapping.required)}, {stack}) AS (column_name, null_rows)",
        "total_rows",
    ).select("table_name", "column_name", F.col("null_rows").cast("long"), F.col("total_rows").cast("long"))


def parse_for_null_report(records: DataFrame, text_col: str, mapping: FieldMapping) -> DataFrame:
    """Parsed records keeping the raw per-column values (for null reports)."""
    text = F.col(text_col)
    raws = [
        (F.try_variant_get(F.col("_v"), path, "string") if path else F.lit(None).cast("string")).alias(f"_raw_{i}")
        for i, (name, _dtype, path) in enumerate(mapping.fields)
        if name in mapping.required
    ]
    listed = F.col("_listed")
    return records.select(text_col, _listed(text).alias("_listed")).select(
        _single_object(text, listed).alias("_object"),
        F.try_variant_get(listed, "$[0]", "variant").alias("_v"),
    ).select("_object", *raws)
