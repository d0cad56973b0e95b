"""How subscription income is shared among artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.plans.star import SONGPLAYS_SQL


def artist_income_shares_monthly(songplays: DataFrame) -> DataFrame:
    """Per month and artist with plays by paying users: plays, listeners, and
    the artist's share of income in two ways. ``pooled_share`` is the part of
    all paid plays; ``listener_share`` divides each user's money among the
    artists that this user played, so every user weighs the same.

    Plays are counted per user and artist first; all later steps work on these
    counts."""
    month = F.trunc("start_time", "month").alias("month_start")
    counts = songplays.where("level = 'paid'").groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("n"))
    users = counts.groupBy("month_start", "user_id").agg(F.sum("n").alias("user_plays"))
    months = users.groupBy("month_start").agg(F.sum("user_plays").alias("month_plays"), F.count("*").alias("payers"))
    artists = counts.join(users, ["month_start", "user_id"]).groupBy("month_start", "artist_id").agg(
        F.sum("n").alias("plays"), F.count("*").alias("listeners"), F.sum(F.col("n") / F.col("user_plays")).alias("parts")
    )
    return artists.join(months, "month_start").select(
        "month_start", "artist_id", "plays", "listeners",
        (F.col("plays") / F.col("month_plays")).alias("pooled_share"), (F.col("parts") / F.col("payers")).alias("listener_share"),
    )


ARTIST_INCOME_SHARES_MONTHLY_SQL = f"""
WITH paid AS (
  SELECT date_trunc('month', start_time)::DATE AS month_start, user_id, artist_id
  FROM ({SONGPLAYS_SQL}) WHERE level = 'paid'
),
parts AS (
  SELECT month_start, user_id, artist_id, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month_start, user_id) AS part
  FROM paid GROUP BY month_start, user_id, artist_id
),
months AS (SELECT month_start, COUNT(*) AS month_plays, COUNT(DISTINCT user_id) AS payers FROM paid GROUP BY 1)
SELECT month_start, artist_id, SUM(n)::BIGINT AS plays, COUNT(*) AS listeners,
       SUM(n) / month_plays AS pooled_share, SUM(part) / payers AS listener_share
FROM parts JOIN months USING (month_start)
GROUP BY month_start, artist_id, month_plays, payers
"""
