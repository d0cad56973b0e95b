"""Songplays of songs whose metadata arrives after their plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.operators.constraints import require_not_null
from playstar.plans import star
from playstar.sources.store import TableStore

_MATCHED = ("artist_name", "title", "song_id", "artist_id")


def add_plays_of_new_songs(store: TableStore, plays: DataFrame, delivery: DataFrame) -> DataFrame:
    """Append the fact rows that match only with the songs of ``delivery``
    (typed like staging_songs) and return them; then store those songs.

    Only songs that are not stored yet meet the plays, and only stored fact
    rows of these songs are compared, so the work follows the delivery, not
    the catalog. Stored rows and ids stay; new ids start at the number of
    stored rows. The songs are stored last: a stopped run can be repeated, and
    a delivery that comes again adds nothing."""
    known = store.read("staging_songs")
    new = delivery.select(*_MATCHED).subtract(known.select(*_MATCHED))
    business = S.SONGPLAY_BUSINESS_COLUMNS
    stored = store.read("songplays")
    start = stored.count()
    same_songs = stored.join(new.select("song_id").distinct(), "song_id", "left_semi").select(business)
    rows = star.number_songplays(star.songplay_rows(plays, new).subtract(same_songs), start=start)
    store.insert(S.SONGPLAYS, require_not_null(rows, S.SONGPLAYS.required, "songplays"))
    store.insert(S.STAGING_SONGS, delivery.select(S.STAGING_SONGS.columns).subtract(known.select(S.STAGING_SONGS.columns)))
    return store.read("songplays").where(F.col("songplay_id") >= start)
