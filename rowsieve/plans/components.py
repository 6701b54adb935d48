"""Connected components of a graph stored as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.kernels.components import label_connected_components
from rowsieve.plans import limits
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.storage import materialize, materialize_with_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` from edges ``(node, other)``, labelling each component with its minimum node id.

    The minimum nodes themselves are omitted. A graph too large for one task is contracted by alternating
    large-star and small-star steps (Kiveris et al., SoCC 2014), which converge in few iterations even on a long chain.
    """
    oriented = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    links = materialize_with_stats(oriented.distinct())
    while links.n_rows > limits.max_task_rows(edges.sparkSession):
        if _is_star_forest(links.rows):
            return links.rows.withColumnRenamed("other", "component")
        links = materialize_with_stats(
            _small_star(materialize(_large_star(links.rows)))
        )
    return links.rows.groupBy(F.lit(True)).applyInArrow(
        _compute_components_locally, "node bigint, component bigint"
    )


def _with_min_neighbor(links: DataFrame) -> DataFrame:
    min_neighbors = links.groupBy("node").agg(
        F.expr("least(min(other), node) AS lowest")
    )
    return join_lookup(links, min_neighbors, ["node"], unique="other")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric = links.union(links.select("other", "node"))
    return (
        _with_min_neighbor(symmetric)
        .where("other > node")
        .selectExpr("other AS node", "lowest AS other")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbor(links)
        .selectExpr("IF(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node has either only incoming edges, or exactly one outgoing edge and no incoming ones."""
    endpoints = links.selectExpr("node", "true AS points").union(
        links.selectExpr("other", "false")
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("count(*) AS degree"), F.expr("bool_or(points) AS points")
    )
    return degrees.where("points AND degree > 1").isEmpty()


def _compute_components_locally(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    components = nodes[
        label_connected_components(len(nodes), *np.split(node_indices, 2))
    ]
    return pa.table({"node": nodes, "component": components}).filter(
        nodes != components
    )
