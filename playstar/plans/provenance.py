"""Where fact rows come from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.operators.keys import assign_dense_ids
from playstar.plans import star
from playstar.session import cut_lineage
from playstar.sources import json_records as J


def trace_songplays_to_lines(raw_lines: DataFrame, json_paths: DataFrame, song_files: DataFrame) -> DataFrame:
    """Per row of the songplays fact the log lines that gave it: songplay_id,
    source_file, line_no. A line that matches several songs has a row for each.

    Lines keep their place through the match with the catalog. The fact is
    numbered from the same rows without it, and each line then finds its row
    by the fact's columns, so no list of lines is ever gathered.

    Parsed input is written before it is filtered: a filter on values of a line
    would parse the line again for each of them."""
    parsed_lines = cut_lineage(J.parse_log_lines(raw_lines, J.json_path_mapping(json_paths)).drop("line"))
    lines = J.loaded_rows(parsed_lines, S.STAGING_EVENTS, "source_file", "line_no")
    songs = J.loaded_rows(cut_lineage(J.parse_song_files(song_files).drop("path", "body")), S.STAGING_SONGS)
    matched = cut_lineage(star.songplay_rows_by(star.plays_of(lines), songs, "source_file", "line_no"))
    business = S.SONGPLAY_BUSINESS_COLUMNS
    fact = assign_dense_ids(matched.select(business).distinct(), business, "songplay_id")
    same = reduce(lambda a, b: a & b, [F.col(f"f.{c}").eqNullSafe(F.col(f"m.{c}")) for c in business])
    return matched.alias("m").join(fact.alias("f"), same).select("f.songplay_id", "m.source_file", "m.line_no")
