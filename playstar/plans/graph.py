"""Graph analytics over listening sequences.

PageRank runs as repeated DataFrame joins: ranks join the weighted edge
list on the source node, contributions are summed per target node, and the
rank held by nodes without out-edges is spread evenly. Nodes get dense
integer ids first so every iteration joins on a long column. Every
iteration's result is written to the checkpoint folder, so each iteration is
one job over a short plan, and convergence is checked every few iterations.
Nodes, edges and results are stored in equal buckets by node, so an iteration
shuffles nothing but the sums that move along the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators.keys import assign_dense_ids
from playstar.session import cut_lineage, cut_lineage_in_buckets

DAMPING = 0.85
EDGES_PER_BUCKET = 500_000


def _buckets(spark: SparkSession, edges: int) -> int:
    """Buckets for so many edges: at least one a core, and a divisor of the
    shuffle partitions, so that each of these falls into one bucket."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = min(most, max(spark.sparkContext.defaultParallelism, edges // EDGES_PER_BUCKET))
    return min(n for n in range(wanted, most + 1) if most % n == 0)


def _node_ids(edges: DataFrame, key_cols: list[str]) -> DataFrame:
    """Dense ids for the distinct node keys at either end of the edges."""
    src = edges.select(*[F.col(f"from_{c}").alias(c) for c in key_cols])
    dst = edges.select(*[F.col(f"to_{c}").alias(c) for c in key_cols])
    nodes = src.unionByName(dst).distinct()
    return assign_dense_ids(nodes, key_cols, id_col="node")


def _null_safe_join(left: DataFrame, nodes: DataFrame, prefix: str, key_cols: list[str], id_name: str) -> DataFrame:
    n = nodes.select(F.col("node").alias(id_name), *[F.col(c).alias(f"_{prefix}{c}") for c in key_cols])
    cond = None
    for c in key_cols:
        eq = left[f"{prefix}{c}"].eqNullSafe(n[f"_{prefix}{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(n, cond).drop(*[f"_{prefix}{c}" for c in key_cols])


def pagerank(
    edges: DataFrame,
    key_cols: list[str],
    weight_col: str,
    damping: float = DAMPING,
    tol: float = 1e-10,
    max_iter: int = 400,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank. ``edges`` has ``from_<k>`` / ``to_<k>`` key columns
    for each k in ``key_cols`` (nulls are ordinary values) and a weight.
    Returns one row per node: its key columns and ``rank``; ranks sum to 1.

    Each iteration is one aggregation over the (node, rank) table joined to
    the normalised edges, where every node without out-edges adds an edge
    to the pseudo-node -1: the sum arriving at -1 is the dangling rank, read
    by the next iteration from the same checkpointed table. Iteration stops
    when the L1 change of the ranks falls below ``tol`` (checked every
    ``check_every`` iterations); if ``max_iter`` don't suffice, the job fails.
    """
    edges = cut_lineage(edges)
    nodes = cut_lineage(_node_ids(edges, key_cols))
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select(*key_cols, F.lit(0.0).alias("rank"))
    e = _null_safe_join(edges, nodes, "from_", key_cols, "src")
    e = _null_safe_join(e, nodes, "to_", key_cols, "dst").groupBy("src", "dst").agg(
        F.sum(weight_col).cast("double").alias("w")
    )
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    normalised = e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    dangling = nodes.join(out, nodes["node"] == out["src"], "left_anti").select(
        F.col("node").alias("src"), F.lit(-1).cast("long").alias("dst"), F.lit(1.0).alias("p")
    )
    buckets = _buckets(edges.sparkSession, edges.count())
    transitions = cut_lineage_in_buckets(normalised.unionByName(dangling).repartition(buckets, "src"), "src", buckets)
    ids = cut_lineage_in_buckets(nodes.select("node").repartition(buckets, "node"), "node", buckets)
    base = (1.0 - damping) / n_nodes

    def ranks_from(arrivals: DataFrame) -> DataFrame:
        d = arrivals.where(F.col("dst") == -1).select(F.col("c").alias("d"), F.lit(0).alias("_k"))
        return (
            ids.join(arrivals.hint("shuffle_hash"), F.col("node") == F.col("dst"), "left")
            .withColumn("_k", F.lit(0))
            .join(F.broadcast(d), "_k", "left")
            .select("node", (F.lit(base) + F.lit(damping) * (
                F.coalesce(F.col("d"), F.lit(0.0)) / n_nodes + F.coalesce(F.col("c"), F.lit(0.0))
            )).alias("rank"))
        )

    def step(ranks: DataFrame) -> DataFrame:
        arrivals = (
            ranks.hint("shuffle_hash").join(transitions, F.col("node") == F.col("src"))
            .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        return cut_lineage_in_buckets(arrivals, "dst", buckets)

    ranks = ids.select("node", F.lit(1.0 / n_nodes).alias("rank"))
    arrivals = step(ranks)
    for it in range(1, max_iter):
        if it % check_every == 0:
            previous = ranks
            ranks = ranks_from(arrivals)
            old = previous.withColumnRenamed("rank", "old").hint("shuffle_hash")
            delta = ranks.join(old, "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("old")))
            ).first()[0]
            if delta is not None and delta < tol:
                break
        else:
            ranks = ranks_from(arrivals)
        arrivals = step(ranks)
    else:
        raise RuntimeError(f"ranks still change by {tol} or more after {max_iter} iterations")
    final = ranks_from(arrivals)
    return nodes.join(final, "node").select(*key_cols, "rank")
