"""Connected components: local contraction within each task, then alternating large-star and small-star steps.

Local contraction resolves every scope whose edges fall in a single task, which is nearly all of them. Only
very large scopes, whose edges span several tasks, go on to the iterative algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). It needs O(log^2 n) iterations even on a long chain.
Each step is an aggregation and a join, so the edges of a high-degree node are not collected in one task either.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from storelens.functions.columns import union_all
from storelens.joins import broadcast_if_small, join_group_totals
from storelens.session import cut_lineage

# Number of Arrow batches a task contracts at a time: one million edges at the default batch size.
BATCHES_PER_CONTRACTION = 100


def find_scoped_components(links: DataFrame, scope: str) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest node in its connected component.

    `links` has the columns `scope`, `node` and `other`; nodes in different scopes are never connected.
    Root nodes and isolated nodes are omitted from the result.
    """
    return _compute_roots(_orient_edges(links, scope).hint("rebalance", scope), scope)


def find_connected_components(links: DataFrame) -> DataFrame:
    """Like `find_scoped_components`, but for a single unscoped graph. Edges are partitioned by their smaller node."""
    edges = _orient_edges(links.withColumn("graph", lit(0)), "graph")
    return _compute_roots(edges.hint("rebalance", "low"), "graph").drop("graph")


def _orient_edges(links: DataFrame, scope: str) -> DataFrame:
    return links.where(col("node") != col("other")).select(
        scope,
        greatest("node", "other").alias("high"),
        least("node", "other").alias("low"),
    )


def _compute_roots(links: DataFrame, scope: str) -> DataFrame:
    pending = cut_lineage(_contract_within_tasks(links, scope))
    converged = []
    while not (
        unconverged := cut_lineage(_find_unconverged_scopes(pending, scope))
    ).isEmpty():
        unconverged = broadcast_if_small(unconverged)
        converged.append(pending.join(unconverged, scope, "left_anti"))
        pending = cut_lineage(
            _small_star(
                _large_star(pending.join(unconverged, scope, "left_semi"), scope), scope
            )
        )
    return union_all([*converged, pending]).select(
        scope, col("high").alias("node"), col("low").alias("root")
    )


def _contract_within_tasks(links: DataFrame, scope: str) -> DataFrame:
    """Replace each chunk of edges with one star per local component, centred on its smallest node."""

    def contract_to_stars(chunk: pd.DataFrame) -> pd.DataFrame:
        by_node = chunk.melt(scope, ["high", "low"], value_name="node").groupby(
            [scope, "node"]
        )
        nodes = by_node.size().index.to_frame(index=False)
        edge_index = by_node.ngroup().to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes))
        while np.ptp(endpoint_roots := roots[edge_index], axis=0).any():
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        stars = nodes.rename(columns={"node": "high"}).assign(
            low=nodes["node"].to_numpy()[roots]
        )
        return stars[roots != nodes.index]

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
            yield contract_to_stars(pd.concat(chunk))

    return links.mapInPandas(contract_partition, links.schema)


def _find_min_neighbours(links: DataFrame, scope: str) -> DataFrame:
    return links.groupBy(scope, "high").agg(F.min("low").alias("smallest"))


def _large_star(links: DataFrame, scope: str) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(links, scope).withColumnRenamed("high", "low")
    joined = join_group_totals(links, min_neighbours, [scope, "low"], "left")
    return joined.select(scope, "high", coalesce("smallest", "low").alias("low"))


def _small_star(links: DataFrame, scope: str) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_group_totals(
        links, _find_min_neighbours(links, scope), [scope, "high"]
    )
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        scope, high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _find_unconverged_scopes(links: DataFrame, scope: str) -> DataFrame:
    """Return the scopes not yet reduced to stars, where some node has a smaller neighbour and a degree above 1."""
    endpoints = links.select(
        scope, posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy(scope, "node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return (
        degrees.where((col("is_high") == 1) & (col("links") > 1))
        .select(scope)
        .distinct()
    )
