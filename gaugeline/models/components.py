"""Connected components for arbitrary graphs."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(one, other)`` edges with a representative of its ``component``.

    Each iteration merges every node into the node with the minimum hash among itself and its
    neighbours (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    The graph shrinks by a constant factor per iteration, so even a long chain converges in
    O(log n) iterations.
    """
    labels = None
    for iteration in count():
        symmetric_edges = edges.selectExpr(
            "stack(2, one, other, other, one) AS (node, neighbour)"
        )
        min_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(endpoint, F.lit(iteration)).alias("hash"),
                    F.col(endpoint).alias("node"),
                )
                for endpoint in ("node", "neighbour")
            )
        )
        node_mapping = materialize(
            symmetric_edges.groupBy("node").agg(
                F.min(min_endpoint)["node"].alias("target")
            )
        )
        labels = (
            node_mapping
            if labels is None
            else _relabel_nodes(labels, "target", node_mapping)
        )
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "one", node_mapping), "other", node_mapping
        ).filter("one != other")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(one, other) AS one", "greatest(one, other) AS other"
            ).distinct()
        )
        if edges.isEmpty():
            return labels.withColumnRenamed("target", "component")


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = df.join(node_mapping.toDF(column, "merged"), column, "left")
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)
