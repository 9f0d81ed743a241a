"""Graph algorithms on edge DataFrames, iterated with DataFrame joins.

Each iteration is a join of the edge table with the current node values and
an aggregate by node. Node values are checkpointed to the shared checkpoint
folder every iteration, so lineage stays short and a lost executor costs one
iteration, not the whole computation. The only values brought to the driver
are per-iteration scalars (a convergence measure, the dangling mass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.config import shared_root


def nodes_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return (edges.select(F.col(src).alias("node"))
            .union(edges.select(F.col(dst).alias("node"))).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 1000,
             steps_per_job: int = 20) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``edges``: src, dst, w (positive weights; one row per pair). Mass of
    nodes without out-edges is spread evenly over all nodes. Returns node,
    score, with scores summing to 1.

    With the dangling mass spread like the teleport mass, the PageRank
    vector is the normalised solution of the linear system
    ``y = (1 - d) / V + d * M y``, where M holds only the real links. That
    system needs no per-iteration scalar, so ``steps_per_job`` iterations
    are chained in one plan; after each chain the values are checkpointed
    and the L1 change of the normalised vector decides whether to stop.
    """
    spark = edges.sparkSession
    shared_root(spark)
    nodes = nodes_of(edges).checkpoint()
    v = nodes.count()
    if v == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    links = (edges.join(out, "src").select(F.col("src").alias("node"), "dst", (F.col("w") / F.col("_out")).alias("p"))
             .checkpoint())
    base = (1.0 - damping) / v
    y = nodes.select("node", F.lit(1.0 / v).alias("y")).checkpoint()
    total = 1.0
    done = 0
    while done < max_iter:
        start = y
        for _ in range(steps_per_job):
            y = _linear_step(y, links, base, damping)
        done += steps_per_job
        y = y.checkpoint()
        new_total = y.agg(F.sum("y")).first()[0]
        delta = (y.join(start.withColumnRenamed("y", "_prev"), "node")
                 .agg(F.sum(F.abs(F.col("y") / F.lit(new_total) - F.col("_prev") / F.lit(total)))).first()[0])
        total = new_total
        if delta < tol:
            break
    return y.select("node", (F.col("y") / F.lit(total)).alias("score"))


def _linear_step(y: DataFrame, links: DataFrame, base: float, damping: float) -> DataFrame:
    """One step of ``y = base + d * M y``. Each node row meets its out-links
    once and emits its own row plus one contribution per link, so the plan
    reads ``y`` once and chained steps grow it linearly."""
    joined = y.join(links, "node", "left")
    parts = F.explode(F.array(
        F.struct(F.col("node").alias("k"), F.lit(0.0).alias("c")),
        F.struct(F.col("dst").alias("k"), (F.col("y") * F.col("p")).alias("c"))))
    rows = joined.select(parts.alias("x")).select("x.*").where(F.col("k").isNotNull())
    return rows.groupBy("k").agg(F.sum("c").alias("_in")).select(
        F.col("k").alias("node"), (F.lit(base) + F.lit(damping) * F.col("_in")).alias("y"))


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    Min-label propagation over both edge directions, followed each round by
    pointer jumping (a node takes its label's label), so long chains close
    in a logarithmic number of rounds. Stops when no label changes.

    The joins are merge joins, as broadcasts would bring the labels to the
    driver several times a round.
    """
    shared_root(edges.sparkSession)
    both = (edges.select(F.col(a).alias("u"), F.col(b).alias("v"))
            .union(edges.select(F.col(b).alias("u"), F.col(a).alias("v")))
            .where(F.col("u") != F.col("v")).distinct().checkpoint())
    labels = nodes_of(edges, a, b).select("node", F.col("node").alias("label")).checkpoint()
    while True:
        spread = both.join(labels.withColumnRenamed("node", "u").hint("merge"), "u").select(F.col("v").alias("node"), "label")
        best = labels.union(spread).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (best.join(best.select(F.col("node").alias("label"), F.col("label").alias("_ll")).hint("merge"), "label", "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label")))
        new = jumped.checkpoint()
        changed = (new.join(labels.withColumnRenamed("label", "_prev").hint("merge"), "node")
                   .where(F.col("label") != F.col("_prev")).limit(1).count())
        labels = new
        if changed == 0:
            return labels
