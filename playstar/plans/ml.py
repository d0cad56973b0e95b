"""Models over user activity, trained and applied with Spark MLlib.

User features are one aggregation of the distinct events per user (counts
of pages, plays, sessions, listening time, errors, active days, ...), so the
feature table has one row per user however long the log. Models are JVM-side
MLlib estimators: logistic regression for churn and upgrade propensity,
implicit-feedback ALS for recommendations, k-means for segments.

Users whose ``user_id % 5 == 0`` are held out from every training set; the
models still score them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.operators.keys import assign_dense_ids
from playstar.plans.events import is_play
from playstar.session import checkpoint_dir, cut_lineage

HOLDOUT_MOD = 5
BLOCK = 4096  # items that are scored at once
DAY_MS = 86_400_000
CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")

# Pages counted as behaviour features: (feature name, page).
PAGE_FEATURES = (
    ("thumbs_up", "Thumbs Up"),
    ("thumbs_down", "Thumbs Down"),
    ("playlist_adds", "Add to Playlist"),
    ("friend_adds", "Add Friend"),
    ("adverts", "Roll Advert"),
    ("home", "Home"),
    ("help", "Help"),
    ("settings", "Settings"),
    ("downgrade_views", "Downgrade"),
    ("upgrade_views", "Upgrade"),
    ("logouts", "Logout"),
    ("errors_page", "Error"),
)


def held_out(user_id: Column | str = "user_id") -> Column:
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return (c % HOLDOUT_MOD) == 0


def user_features(events: DataFrame) -> DataFrame:
    """One row per user: activity counts and rates (all doubles)."""
    play = is_play()
    aggs = [
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.count_distinct(F.when(play, F.col("artist"))).alias("artists"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_distinct("event_date").alias("active_days"),
        ((F.max("ts") - F.min("ts")) / DAY_MS).alias("span_days"),
        F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"),
        F.max(F.when(F.col("gender") == "M", 1.0).otherwise(0.0)).alias("male"),
        ((F.min("ts") - F.min("registration")) / DAY_MS).alias("tenure_days"),
    ] + [F.count_if(F.col("page") == page).alias(name) for name, page in PAGE_FEATURES]
    feats = events.groupBy("user_id").agg(*aggs)
    per = feats.select(
        "*",
        (F.col("plays") / F.greatest(F.col("sessions"), F.lit(1))).alias("plays_per_session"),
        (F.col("thumbs_down") / F.greatest(F.col("plays"), F.lit(1))).alias("thumbs_down_rate"),
        (F.col("adverts") / F.greatest(F.col("plays"), F.lit(1))).alias("advert_rate"),
        (F.col("events") / F.greatest(F.col("span_days"), F.lit(1.0))).alias("events_per_day"),
    )
    return per.select(
        "user_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in per.columns if c != "user_id"]
    )


def _feature_names(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("user_id", "label")]


def _log_scaled(features: DataFrame) -> DataFrame:
    """log1p of the non-negative counts, so heavy users don't dominate."""
    return features.select(
        "user_id", *[c for c in ("label",) if c in features.columns],
        *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in _feature_names(features)],
    )


def _classify(table: DataFrame, out_col: str) -> DataFrame:
    """Train logistic regression on users not held out; score every user."""
    # One row per user, written once: the optimiser's passes read this small
    # table instead of recomputing the event aggregation each time.
    data = cut_lineage(_log_scaled(table))
    names = _feature_names(data)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                           maxIter=100),
    ])
    train = data.where(~held_out()).withColumn("label", F.col("label").cast("double"))
    model = pipeline.fit(train)
    scored = model.transform(data.withColumn("label", F.col("label").cast("double")))
    return scored.select(
        F.col("user_id").cast("int"), F.col("label").cast("int"),
        vector_to_array("probability")[1].alias(out_col),
    )


def churn_prediction(events: DataFrame) -> DataFrame:
    """Churn probability per user; label 1 when the user confirmed a
    cancellation. Features skip the cancellation pages and cancelled rows."""
    users = events.where(F.col("user_id").isNotNull())
    labels = users.groupBy("user_id").agg(
        F.max(F.when(F.col("page") == "Cancellation Confirmation", 1).otherwise(0)).alias("label")
    )
    usable = users.where(~F.col("page").isin(*CANCEL_PAGES) & ~F.col("auth").eqNullSafe("Cancelled"))
    table = labels.join(user_features(usable), "user_id", "left").fillna(0.0)
    return _classify(table, "churn_probability")


def upgrade_propensity(events: DataFrame) -> DataFrame:
    """Upgrade probability per user who started on the free level; label 1
    when the user submitted an upgrade. Features use only the user's free
    rows before the first submitted upgrade."""
    users = events.where(F.col("user_id").isNotNull())
    per_user = users.groupBy("user_id").agg(
        F.min_by("level", F.struct("ts", "level")).alias("first_level"),
        F.min(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("upgrade_ts"),
    ).where(F.col("first_level") == "free")
    before = users.join(per_user, "user_id").where(
        (F.col("level") == "free") & (F.col("upgrade_ts").isNull() | (F.col("ts") < F.col("upgrade_ts")))
    )
    labels = per_user.select("user_id", F.when(F.col("upgrade_ts").isNotNull(), 1).otherwise(0).alias("label"))
    table = labels.join(user_features(before.drop("first_level", "upgrade_ts")), "user_id", "left").fillna(0.0)
    return _classify(table, "upgrade_probability")


def _in_blocks(factors: DataFrame, order: Column, *bounds: Column, size: int = BLOCK) -> DataFrame:
    """Factors in rows of ``size`` vectors that follow each other in ``order``:
    block (from 0), ids, vectors (joined end to end) and the ``bounds``."""
    placed = assign_dense_ids(factors.withColumn("_order", order), ["_order", "id"], id_col="place")
    blocks = placed.groupBy(F.floor(F.col("place") / size).alias("block")).agg(
        F.collect_list(F.struct("id", "features")).alias("rows"), *bounds
    )
    return cut_lineage(blocks.withColumns({"ids": F.col("rows.id"), "vectors": F.flatten("rows.features")}).drop("rows"))


def _best_in_blocks(users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """For each pair of blocks, each user's n best items: user_id, item, score."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for user_ids, user_vectors, item_ids, item_vectors in batch.itertuples(index=False):
                scores = user_vectors.reshape(len(user_ids), -1) @ item_vectors.reshape(len(item_ids), -1).T
                k = min(n, len(item_ids))
                best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                yield pd.DataFrame({
                    "user_id": np.repeat(user_ids, k), "item": item_ids[best.ravel()],
                    "score": np.take_along_axis(scores, best, axis=1).ravel(),
                })

    pairs = users.select(F.col("ids").alias("user_ids"), F.col("vectors").alias("user_vectors"), "reach").join(
        items.select("ids", "vectors", "length"), F.col("length") > F.col("reach")
    )
    return pairs.drop("reach", "length").mapInPandas(score, "user_id int, item int, score float")


def best_items(user_factors: DataFrame, item_factors: DataFrame, n: int, size: int = BLOCK) -> DataFrame:
    """The n items with the highest product of factors for every user: user_id,
    and best, an array of (score, item) from the highest score down.

    A product is at most the product of both lengths. So every user meets the
    longest items first, and then only those that are long enough to beat the
    n-th best of these."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    items = _in_blocks(item_factors.withColumn("length", length), -F.col("length"), F.max("length").alias("length"), size=size)
    users = user_factors.withColumn("length", length)

    def best(found: DataFrame) -> DataFrame:
        ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "item")))
        return found.groupBy("user_id").agg(F.slice(ranked, 1, n).alias("best"))

    everyone = _in_blocks(users, F.col("id"), F.min(F.lit(-1.0)).alias("reach"), size=size // 4)
    spread = everyone.repartition(users.sparkSession.sparkContext.defaultParallelism)
    first = cut_lineage(_best_in_blocks(spread, F.broadcast(items.where("block = 0")), n))
    # Scores are floats, so the bound has some room for their rounding.
    nth = -F.element_at("best", -1)["minus"]
    reach = F.when(F.size("best") < n, -1.0).when(F.col("length") == 0, float("inf")).otherwise(
        (nth - F.abs(nth) * 1e-5) / F.col("length")
    )
    waiting = users.join(best(first).select(F.col("user_id").alias("id"), "best"), "id").withColumn("reach", reach)
    longest = items.where("block = 1").select(F.max("length").alias("longest"))
    waiting = waiting.join(F.broadcast(longest), F.col("longest") > F.col("reach")).select("id", "features", "reach")
    more = _best_in_blocks(_in_blocks(waiting, F.col("reach"), F.min("reach").alias("reach"), size=size // 4),
                           items.where("block > 0"), n)
    return best(first.unionByName(more))


def song_recommendations(fact_rows: DataFrame, n: int = 10, rank: int = 16, seed: int = 42) -> DataFrame:
    """Top-n songs per user from implicit feedback (play counts per user and
    song in the fact) with alternating least squares. Songs get dense
    integer ids for the model; the mapping joins back on those ids."""
    checkpoint_dir(fact_rows.sparkSession)
    counts = cut_lineage(fact_rows.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays")))
    songs = assign_dense_ids(counts.select("song_id").distinct(), ["song_id"], id_col="item")
    ratings = cut_lineage(counts.join(songs, "song_id").select("user_id", F.col("item").cast("int"), "plays"))
    als = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.1, alpha=10.0, seed=seed, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(ratings)
    recs = best_items(model.userFactors, model.itemFactors, n).select("user_id", F.posexplode("best").alias("pos", "r"))
    return recs.join(songs, F.col("r.item") == songs["item"]).select(
        F.col("user_id").cast("int"), (F.col("pos") + 1).cast("int").alias("rank"), "song_id",
        (-F.col("r.minus")).cast("double").alias("score"),
    )


def user_segments(events: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means segments over standardised, log-scaled user features; each
    user with its segment and the features that describe it."""
    feats = cut_lineage(user_features(events.where(F.col("user_id").isNotNull())))
    data = _log_scaled(feats)
    names = _feature_names(data)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(data)
    segments = model.transform(data).select("user_id", F.col("segment").cast("int"))
    return segments.join(feats, "user_id").select(
        F.col("user_id").cast("int"), "segment", "plays", "sessions",
        (F.col("listen_seconds") / 3600).alias("listen_hours"), "thumbs_up", "thumbs_down", "adverts",
        "paid_share", "active_days",
    )
