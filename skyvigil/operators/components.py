"""Connected components using randomised contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis"
(2020). Each iteration merges every node into the neighbour with the lowest hash and keeps only
the edges between different groups. An iteration is expected to remove at least a quarter of the
nodes regardless of topology, so even a long chain takes a logarithmic number of iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from skyvigil.operators.joins import skew_join
from skyvigil.settings import FINAL_STEP_LINKS
from skyvigil.sources.scratch import materialize_with_count

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `component` and that component's `total_weight`.

    `nodes` has one row per `node`, with a `weight`. `edges` has two columns of node IDs. A
    component is identified by its lowest node ID, and an isolated node forms its own component.
    """
    edges, edge_count = materialize_with_count(edges.toDF("a", "b").where("a != b"))
    representatives = _find_representatives(
        edges, edge_count, FINAL_STEP_LINKS.of(edges.sparkSession)
    )
    members, node_count = materialize_with_count(
        skew_join(
            nodes, representatives, ["node"], "left", right_rows=2 * edge_count
        ).withColumn("leader", coalesce("leader", "node"))
    )
    totals = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.sum("weight").alias("total_weight")
    )
    return skew_join(members, totals, ["leader"], right_rows=node_count).drop("leader")


def local_connected_components(node_count: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, computed within a single task.

    `endpoints` has two rows of node indices. Trees are hooked to their lowest neighbour, then path-compressed.
    """
    parent = np.arange(node_count)
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _find_representatives(
    edges: DataFrame, edge_count: int, max_local_edges: int
) -> DataFrame:
    """Map each `node` in `edges` to `leader`, the representative node of its component."""
    contractions = []
    while edge_count > max_local_edges:
        mapping, node_count = materialize_with_count(
            _min_hash_neighbours(edges, seed=len(contractions))
        )
        contractions.append((mapping, node_count))
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges,
                mapping.toDF(endpoint, "leader"),
                [endpoint],
                right_rows=node_count,
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        cross_group_edges = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, edge_count = materialize_with_count(cross_group_edges.distinct())

    representatives = edges.toDF("node", "leader")
    resolved_count = 2 * edge_count
    if edge_count:
        representatives = edges.coalesce(1).mapInPandas(
            _resolve_components_locally, representatives.schema
        )
    for mapping, _ in reversed(contractions):
        joined = skew_join(
            mapping,
            representatives.toDF("leader", "later"),
            ["leader"],
            "left",
            right_rows=resolved_count,
        )
        representatives, resolved_count = materialize_with_count(
            joined.selectExpr("node", "ifnull(later, leader) AS leader")
        )
    return representatives


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to `leader`, the node with the lowest hash among itself and its neighbours."""
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader",
        )
        .groupBy("node")
        .agg(expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )


def _resolve_components_locally(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Map each node in the remaining edges to its component's representative, in memory."""
    if not (frames := list(batches)):
        return
    edges = pd.concat(frames)
    endpoints, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]))
    yield pd.DataFrame(
        {
            "node": nodes,
            "leader": nodes[
                local_connected_components(len(nodes), endpoints.reshape(2, -1))
            ],
        }
    )
