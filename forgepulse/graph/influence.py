"""PageRank on the star graph (Brin and Page, 1998)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.network import OTHER_SIDE, REPO, USER, BipartiteGraph
from forgepulse.sources.scratch import materialize

# Iterations between score checkpoints. They reuse one edge shuffle per side, and all of them are
# recomputed if an executor is lost.
ITERATIONS_PER_CHECKPOINT = 10


def compute_pagerank(
    graph: BipartiteGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each repository's `stargazers` and `score` after `iterations` synchronous updates.

    Every node starts at 1 and splits its score evenly across its edges, so stars from a user
    who stars everything carry little weight. Repository scores depend only on the previous
    iteration's user scores and vice versa, so each iteration computes only the side needed for
    the final repository scores.
    """
    side = USER if iterations % 2 else REPO
    scores = graph.degrees(side, "degree").withColumn("score", F.lit(1.0))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "influence")
        contributions = scores.select(
            side, (F.col("score") / F.col("degree")).alias("share")
        )
        scores = (
            graph.attach(contributions, side)
            .groupBy(OTHER_SIDE[side])
            .agg(
                F.count("*").alias("degree"),
                (1 - damping + damping * F.sum("share")).alias("score"),
            )
        )
        side = OTHER_SIDE[side]
    return scores.withColumnRenamed("degree", "stargazers")
