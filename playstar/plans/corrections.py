"""Bring stored tables in line with a corrected song catalog.

The fact is stored in parts by a hash of the song. Only songs whose catalog
rows changed meet the plays again, and only parts with rows to add or remove
are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.operators.keys import assign_dense_ids
from playstar.plans import star
from playstar.session import cut_lineage, new_run_id, partitioned_by_range
from playstar.sources.store import TableStore

_MATCHED = ("artist_name", "title", "song_id", "artist_id")
PARTS = 16


def _part() -> Column:
    return F.pmod(F.hash("song_id"), F.lit(PARTS)).cast("string").alias("part")


def store_for_corrections(store: TableStore, plays: DataFrame, catalog: DataFrame) -> None:
    """Replace songplays, songs and artists, and staging_songs by ``catalog``,
    typed like it, to compare later ones with."""
    fact = star.build_songplays(plays, catalog)
    stored = store.stage("songplays", fact.select("*", _part()).hint("rebalance", "part"), new_run_id(), partition_by=["part"])
    store.publish("songplays", stored, S.SONGPLAYS.columns)
    store.drop_stored("songplays", keep=stored)
    store.replace({"songs": star.build_songs(catalog), "artists": star.build_artists(catalog), "staging_songs": catalog})


def _compared(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows of both, with ``was`` and `now`: whether the old and
    the new ones have them."""
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    return both.groupBy(*old.columns).agg((~F.min("_new")).alias("was"), F.max("_new").alias("now"))


def _correct_songplays(store: TableStore, plays: DataFrame, catalog: DataFrame) -> tuple[str, int, int, int]:
    old, new = store.read("staging_songs").select(*_MATCHED), catalog.select(*_MATCHED)
    changed = cut_lineage(_compared(old, new).where("was != now").select("song_id").distinct())
    name, key = store.stored("songplays")[-1], S.SONGPLAY_BUSINESS_COLUMNS
    stored = store.read(name)
    there = stored.join(changed, "song_id", "left_semi").select(*key, "songplay_id", F.lit(False).alias("wanted"))
    wanted = star.songplay_rows_by(plays, new.join(changed, "song_id", "left_semi"), distinct=False).select(
        *key, F.lit(None).cast("bigint").alias("songplay_id"), F.lit(True).alias("wanted")
    )
    # One shuffle brings equal rows together and puts new ones into the order of their ids.
    ranges = partitioned_by_range(there.unionByName(wanted), [F.col(c).asc_nulls_first() for c in key[:2]])
    compared = ranges.groupBy(*key).agg(F.max("songplay_id").alias("songplay_id"), F.max("wanted").alias("wanted"))
    changes = assign_dense_ids(compared.where("songplay_id is null or not wanted").drop("wanted").withColumn("part", _part()),
                               key, id_col="place", in_ranges=True)
    is_new = F.col("songplay_id").isNull()
    touched = {r.part: r for r in changes.groupBy("part").agg(F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("gone")).collect()}
    added, removed = sum(r.new for r in touched.values()), sum(r.gone for r in touched.values())
    if touched:
        before = {r.part: r for r in stored.groupBy("part").agg(F.count("*").alias("rows"), F.max("songplay_id").alias("last")).collect()}
        start = max((r.last for r in before.values()), default=0) + 1
        # A removed row comes twice, from the table and from the changes.
        rows = changes.withColumn("songplay_id", F.coalesce("songplay_id", F.col("place") + start)).select(stored.columns)
        both = partitioned_by_range(stored.where(F.col("part").isin(list(touched))).unionByName(rows), [F.col("part"), F.col("songplay_id")])
        once = F.count("*").over(Window.partitionBy("part", "songplay_id")) == 1
        store.overwrite_parts(name, both.withColumn("_once", once).where("_once").drop("_once"), "part")
        for part, r in touched.items():
            if part in before and before[part].rows + r.new == r.gone:
                store.spark.sql(f"ALTER TABLE {store.qualified(name)} DROP IF EXISTS PARTITION (part = '{part}')")
        store.spark.sql(f"ALTER TABLE {store.qualified(name)} RECOVER PARTITIONS")  # finds parts that had no rows before
    return "songplays", added, removed, store.read("songplays").count()


def apply_catalog_corrections(store: TableStore, plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Make songplays, songs and artists what ``catalog`` gives. Returns
    table_name, rows_added, rows_removed, row_count.

    Rows of the fact that stay keep their ids; new ones get higher ids than
    any stored row. The catalog is stored last, so a stopped run can be
    repeated, and a repeated run changes nothing."""
    counts = [_correct_songplays(store, plays, catalog)]
    for name, rows in (("songs", star.build_songs(catalog)), ("artists", star.build_artists(catalog))):
        found = _compared(store.read(name), rows).agg(*(F.expr(f"count_if({x})") for x in ("now and not was", "was and not now", "now"))).first()
        counts.append((name, *found))
        if found[0] or found[1]:
            store.replace({name: rows})
    store.replace({"staging_songs": catalog})
    return store.spark.createDataFrame(counts, "table_name string, rows_added bigint, rows_removed bigint, row_count bigint")
