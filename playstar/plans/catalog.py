"""Reports over the song catalog alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_artist_stats(catalog: DataFrame) -> DataFrame:
    """Per artist: songs, dated songs, release-year range and the mean
    duration over its distinct (song_id, duration) pairs."""
    dated = F.col("year") > 0
    years = catalog.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct(F.when(dated, F.col("song_id"))).alias("dated_songs"),
        F.min(F.when(dated, F.col("year"))).cast("int").alias("first_year"),
        F.max(F.when(dated, F.col("year"))).cast("int").alias("last_year"),
    )
    durations = (
        catalog.select("artist_id", "song_id", "duration").distinct()
        .groupBy("artist_id").agg(F.avg("duration").alias("avg_duration"))
    )
    return years.join(durations, "artist_id", "left").select(
        "artist_id", F.col("songs").cast("long"), F.col("dated_songs").cast("long"),
        "first_year", "last_year", F.col("avg_duration").cast("double"),
    )


def catalog_songs_by_decade(catalog: DataFrame) -> DataFrame:
    """Songs and artists per release decade; year 0 (unknown) is the null
    decade."""
    year = F.col("year").cast("long")
    decade = F.when(year > 0, (year - year % 10).cast("int"))
    return catalog.groupBy(decade.alias("decade")).agg(
        F.count_distinct("song_id").cast("long").alias("songs"),
        F.count_distinct("artist_id").cast("long").alias("artists"),
    )


def artist_geo_grid(catalog: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """Artists and songs per latitude/longitude cell of ``cell_degrees``."""
    lat, lon = F.col("artist_latitude"), F.col("artist_longitude")

    def cell(c):
        return (F.floor(c / cell_degrees) * cell_degrees).cast("int")

    return catalog.where(lat.isNotNull() & lon.isNotNull()).groupBy(
        cell(lat).alias("lat_cell"), cell(lon).alias("lon_cell")
    ).agg(
        F.count_distinct("artist_id").cast("long").alias("artists"),
        F.count_distinct("song_id").cast("long").alias("songs"),
    )


def resolve_artist_conflicts(catalog: DataFrame) -> DataFrame:
    """One record per artist: its most common name (ties: smallest text) and
    its most common (location, latitude, longitude) combination (ties: a
    real location first, then present coordinates, then the smallest values,
    nulls last).

    Counting happens per (artist, variant) first, so each artist's choice is
    a min over its few variants, never over its song rows."""
    names = (
        catalog.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("artist_id").agg(F.min_by("artist_name", F.struct(-F.col("n"), F.col("artist_name"))).alias("name"))
    )
    loc, la, lo = F.col("artist_location"), F.col("artist_latitude"), F.col("artist_longitude")

    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    places = (
        catalog.groupBy("artist_id", "artist_location", "artist_latitude", "artist_longitude")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("artist_id")
        .agg(F.min_by(
            F.struct(loc.alias("location"), la.alias("latitude"), lo.alias("longitude")),
            F.struct(
                -F.col("n"),
                flag(loc.isNull() | (loc == "")),
                flag(la.isNull() | lo.isNull()),
                flag(loc.isNull()), loc,
                flag(la.isNull()), la,
                flag(lo.isNull()), lo,
            ),
        ).alias("p"))
    )
    counts = catalog.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct(F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude"))
        .alias("variants"),
    )
    return names.join(places, "artist_id").join(counts, "artist_id").select(
        "artist_id", "name", F.col("p.location").alias("location"),
        F.col("p.latitude").cast("double").alias("latitude"), F.col("p.longitude").cast("double").alias("longitude"),
        F.col("songs").cast("long"), F.col("variants").cast("long"),
    )


# --------------------------------------------------------------------------
# Check statements (DuckDB dialect) over the decoded input tables.
# --------------------------------------------------------------------------

CATALOG_ARTIST_STATS_SQL = """
WITH durations AS (
  SELECT artist_id, AVG(duration) AS avg_duration
  FROM (SELECT DISTINCT artist_id, song_id, duration FROM song_catalog) GROUP BY 1
)
SELECT c.artist_id, COUNT(DISTINCT c.song_id) AS songs,
       COUNT(DISTINCT c.song_id) FILTER (WHERE c.year > 0) AS dated_songs,
       CAST(MIN(c.year) FILTER (WHERE c.year > 0) AS INTEGER) AS first_year,
       CAST(MAX(c.year) FILTER (WHERE c.year > 0) AS INTEGER) AS last_year,
       ANY_VALUE(d.avg_duration) AS avg_duration
FROM song_catalog c JOIN durations d USING (artist_id) GROUP BY 1
"""

CATALOG_SONGS_BY_DECADE_SQL = """
SELECT CASE WHEN year > 0 THEN CAST((year // 10) * 10 AS INTEGER) END AS decade,
       COUNT(DISTINCT song_id) AS songs, COUNT(DISTINCT artist_id) AS artists
FROM song_catalog GROUP BY 1
"""

ARTIST_GEO_GRID_SQL = """
SELECT CAST(floor(artist_latitude / 10) * 10 AS INTEGER) AS lat_cell,
       CAST(floor(artist_longitude / 10) * 10 AS INTEGER) AS lon_cell,
       COUNT(DISTINCT artist_id) AS artists, COUNT(DISTINCT song_id) AS songs
FROM song_catalog WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL GROUP BY 1, 2
"""

RESOLVE_ARTIST_CONFLICTS_SQL = """
WITH names AS (SELECT artist_id, artist_name, COUNT(*) AS n FROM song_catalog GROUP BY 1, 2),
name_pick AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, artist_name ASC) AS r FROM names)
  WHERE r = 1
),
places AS (
  SELECT artist_id, artist_location, artist_latitude, artist_longitude, COUNT(*) AS n
  FROM song_catalog GROUP BY 1, 2, 3, 4
),
place_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY artist_id ORDER BY n DESC,
        CASE WHEN artist_location IS NULL OR artist_location = '' THEN 1 ELSE 0 END,
        CASE WHEN artist_latitude IS NULL OR artist_longitude IS NULL THEN 1 ELSE 0 END,
        artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS r
    FROM places)
  WHERE r = 1
),
counts AS (
  SELECT artist_id, COUNT(DISTINCT song_id) AS songs,
         COUNT(DISTINCT {'n': artist_name, 'l': artist_location, 'a': artist_latitude, 'o': artist_longitude})
           AS variants
  FROM song_catalog GROUP BY 1
)
SELECT n.artist_id, n.name, p.artist_location AS location, p.artist_latitude AS latitude,
       p.artist_longitude AS longitude, c.songs, c.variants
FROM name_pick n JOIN place_pick p USING (artist_id) JOIN counts c USING (artist_id)
"""
