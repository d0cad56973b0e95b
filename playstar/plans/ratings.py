"""Likes and dislikes, credited to the song that was playing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar import schemas as S
from playstar.operators.sequence import carry_forward, position_rows
from playstar.plans.events import PLAY_PAGE, is_play, unique_events

LIKE, DISLIKE = "Thumbs Up", "Thumbs Down"


def song_approval(listen_events: DataFrame) -> DataFrame:
    """Per artist and song as played: plays, likes, dislikes and the share of
    likes among both.

    The log doesn't say which song a like is for, so it goes to the last play
    before it in its session: one ordered pass over plays and ratings, which
    also spreads a very long session over many tasks. Of plays at the same
    place, the greatest artist and song is the last."""
    events = unique_events(listen_events.where(F.col("page").isin(PLAY_PAGE, LIKE, DISLIKE)))
    # The session goes along, so that no rating is credited to an earlier session's song.
    song = F.when(is_play(), F.struct("sessionId", "artist", "song"))
    steps = events.select("sessionId", "ts", "itemInSession", is_play().alias("is_play"), "artist", "song", "page",
                          song.alias("own"))
    ordered = position_rows(steps, ["sessionId"], ["ts", "itemInSession", "is_play", "artist", "song"])
    playing = carry_forward(ordered, ["sessionId"], "own", "playing").where("playing.sessionId <=> sessionId")
    likes, dislikes = F.count_if(F.col("page") == LIKE), F.count_if(F.col("page") == DISLIKE)
    return playing.groupBy("playing.artist", "playing.song").agg(
        F.count_if("is_play").alias("plays"), likes.alias("likes"), dislikes.alias("dislikes"),
        F.try_divide(likes, likes + dislikes).alias("approval"),
    )


SONG_APPROVAL_SQL = f"""
WITH events AS (
  SELECT DISTINCT {", ".join(S.LOG_COLUMNS)} FROM listen_events WHERE page IN ('NextSong', 'Thumbs Up', 'Thumbs Down')
),
numbered AS (
  SELECT *, COUNT(*) FILTER (page = 'NextSong') OVER (
    PARTITION BY sessionId ORDER BY ts, itemInSession, page = 'NextSong', artist NULLS FIRST, song NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS play_no
  FROM events
),
ratings AS (
  SELECT sessionId, play_no, COUNT(*) FILTER (page = 'Thumbs Up') AS likes, COUNT(*) FILTER (page = 'Thumbs Down') AS dislikes
  FROM numbered WHERE page <> 'NextSong' GROUP BY ALL
)
SELECT p.artist, p.song, COUNT(*) AS plays, COALESCE(SUM(likes), 0)::BIGINT AS likes,
       COALESCE(SUM(dislikes), 0)::BIGINT AS dislikes, SUM(likes) / SUM(likes + dislikes) AS approval
FROM numbered p LEFT JOIN ratings USING (sessionId, play_no)
WHERE p.page = 'NextSong'
GROUP BY 1, 2
"""
