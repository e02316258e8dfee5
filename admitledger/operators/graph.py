"""Connected components of an undirected graph held as an edge DataFrame.

Large stars and small stars alternate (Kiveris et al., Connected Components in MapReduce and Beyond,
2014): a large star links a node's larger neighbours to its smallest one, a small star its smaller
neighbours and itself.  Both keep the components and bring the edges closer to one star around each
component's smallest node, in O(log^2 n) rounds whatever the order of the nodes.  The loop ends when a
round changes nothing.

Each star is a grouped ``min`` joined back to the edges; a hub's edges lie on the side of the join that
adaptive execution can split.  Every round's edges are written as a table in the shared work folder, so
plans stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitledger.session import discard, materialize


def _stars(edges: DataFrame) -> DataFrame:
    """One large star and one small star round over edges (a, b) with a > b."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    large = large.distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each node with the smallest node of its component.

    ``edges`` holds one row per undirected edge; self loops and repeats are allowed, edges with a null end
    are ignored.  Returns (node, component).
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    pairs = materialize(pairs.distinct(), "components")
    nodes = pairs.where("a = b").select("a", "b")
    current = materialize(pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), "components")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(current)
    while before[0]:
        following = materialize(_stars(current), "components")
        discard(current)
        current, now = following, state(following)
        if now == before:
            break
        before = now
    roots = current.select(F.col("b").alias("a"), "b").union(nodes.join(current, "a", "left_anti"))
    return current.union(roots).distinct().select(F.col("a").alias("node"), F.col("b").alias("component"))
