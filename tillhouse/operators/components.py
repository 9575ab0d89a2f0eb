"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves the length of every path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.sources.scratch import materialize, create_scratch_folder


def connected_components(input_edges: DataFrame, first: str, second: str) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its component."""
    oriented_edges = input_edges.select(
        greatest(first, second).alias("node"), least(first, second).alias("parent")
    )
    scratch = create_scratch_folder(input_edges.sparkSession)
    edges = materialize(
        oriented_edges.filter("node != parent").distinct(), scratch.new_path()
    )
    while not _is_star_forest(edges):
        sample = KeySample(edges)
        prev_scratch = scratch
        scratch = create_scratch_folder(input_edges.sparkSession)
        edges = materialize(
            _small_star(_large_star(edges, sample), sample), scratch.new_path()
        )
        prev_scratch.discard()
    return edges.selectExpr("node", "parent AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check convergence: no node has multiple parents, or both a parent and a child.

    The check costs one shuffle, compared with five for a full iteration.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (member, as_child, as_parent)"
    )
    role_counts = endpoints.groupBy("member").agg(
        (F.sum("as_child") + F.max("as_parent")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _large_star(edges: DataFrame, sample: KeySample) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one."""
    grandparents = edges.groupBy(col("node").alias("middle")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = salted_join(
        edges,
        grandparents.withColumnRenamed("middle", "parent"),
        ["parent"],
        sample=sample,
    )
    return joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def _small_star(edges: DataFrame, sample: KeySample) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = salted_join(edges, min_parents, ["node"], sample=sample)
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()
