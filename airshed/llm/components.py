"""Local (NumPy) and distributed (Spark) connected components."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from airshed.operators.joins import join_lookup
from airshed.session import materialize


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a 2 x N edge array to edges from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[root]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum, given edges to a smaller ``parent``.

    Alternates small-star and large-star steps (Kiveris et al., 2014), which converges in few
    iterations even on long chains and never increases the edge count. Skew from large components
    is confined to a join that Spark can split. Each iteration is materialized, so losing an
    executor costs at most one iteration.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")
    while True:
        small_star = materialize(
            edges.select("node", "parent")
            .distinct()
            .withColumn("least", F.min("parent").over(Window.partitionBy("node")))
            .select(
                when(parent == min_parent, node).otherwise(parent).alias("node"),
                min_parent.alias("parent"),
                (parent != min_parent).alias("moved"),
            )
        )
        grandparents = small_star.groupBy(node.alias("parent")).agg(
            F.min("parent").alias("least")
        )
        edges = materialize(
            join_lookup(small_star, grandparents.hint("merge"), ["parent"]).select(
                "node",
                coalesce(min_parent, parent).alias("parent"),
                (col("moved") | min_parent.isNotNull()).alias("moved"),
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
