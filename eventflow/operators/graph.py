"""PageRank over a weighted directed graph held as DataFrames.

Each iteration is a join of the rank vector with the normalised edge list and an aggregation
per target node; the mass of dangling nodes (no out-edge) is spread uniformly. Every iteration
is written once to the shared work folder, which cuts its lineage, and one aggregate over the
written vector returns two sums: the total absolute change, which stops the loop once below
``tol``, and the dangling mass for the next step. Only those two numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import delete_own_path, work_path


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
) -> DataFrame:
    """Stationary ranks of ``nodes(node)`` under ``edges(src, dst, weight)``: node, rank.

    A walker follows an out-edge with probability ``damping`` in proportion to its weight and
    otherwise jumps to a uniformly chosen node; a node without out-edges always jumps. The
    iteration starts from the uniform vector.
    """
    spark = nodes.sparkSession
    work = work_path(spark, "pagerank")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = _write_read(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")),
        f"{work}/links",
    )
    flagged = (
        nodes.select("node").distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
        .select("node", F.col("_has_out").isNull().alias("dangling"))
    )
    flagged = _write_read(flagged, f"{work}/nodes")
    n, n_dangling = flagged.agg(F.count(F.lit(1)), F.count(F.when(F.col("dangling"), 1))).first()
    if n == 0:
        return flagged.select("node", F.lit(0.0).alias("rank"))
    ranks = flagged.withColumn("rank", F.lit(1.0 / n))
    lost = n_dangling / n
    previous_path = None
    for i in range(max_iter):
        inflow = ranks.join(links, ranks.node == links.src).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in")
        )
        base = (1.0 - damping) / n + damping * lost / n
        new = (
            ranks.select("node", "dangling", F.col("rank").alias("_old"))
            .join(inflow, "node", "left")
            .select("node", "dangling", "_old", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        )
        path = f"{work}/ranks-{i}"
        written = _write_read(new, path)
        change, lost = written.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = written.drop("_old")
        if previous_path:
            delete_own_path(spark, previous_path)
        previous_path = path
        if change < tol:
            break
    else:
        raise RuntimeError(f"the ranks did not settle within {max_iter} iterations")
    return ranks.select("node", "rank")
