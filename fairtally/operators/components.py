"""Connected components.

The loop alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which never add edges and converge in a number of iterations that grows only
with the logarithm of a component's size. Between iterations, each task merges the edges in its own
partition, which resolves small components immediately.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from fairtally.operators.joins import join_summary
from fairtally.sources.files import scratch_folder
from fairtally.workspace import materialize

BLOCK_EDGES = 1_000_000


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each node with the minimum node of its component. ``edges`` must have two non-null columns.

    Returns ``node`` and ``root`` for every non-root node. Fewer iterations are needed if adjacent edges are
    already in the same partition. A task holds about ``block_edges`` edges in memory at a time.
    """
    src, dst = edges.columns
    links = edges.where(col(src) != col(dst))
    links = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    # Write each iteration to Parquet so that Spark has accurate size statistics. A checkpoint would inherit the
    # size estimate of the upstream joins, which compounds with each iteration until query planning stalls.
    spark = edges.sparkSession
    with scratch_folder(spark, "components") as scratch:
        for iteration in itertools.count():
            path = scratch.locate(f"pass-{iteration}")
            _merge_within_tasks(links, block_edges).write.parquet(path)
            links = spark.read.schema(links.schema).parquet(path)
            if _is_star_forest(links):
                break
            links = _small_star(_large_star(links))
        return materialize(links)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "member")
    degrees = endpoints.groupBy("member").agg(
        count("*").alias("links"), bool_or(col("role") == "node").alias("led")
    )
    return degrees.where(col("led") & (col("links") > 1)).isEmpty()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum root, if it has one."""
    joined_df = join_summary(
        edges, _get_min_roots(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum root, and connect its other roots to that one."""
    joined_df = join_summary(edges, _get_min_roots(edges), ["node"])
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(node.alias("node"), col("least").alias("root")).hint(
        "rebalance", "root"
    )


def _merge_within_tasks(edges: DataFrame, block_edges: int) -> DataFrame:
    """Replace each block of edges with a star forest that has the same connected components."""

    # The helpers are nested so that they are pickled by value: executors do not need this package installed.
    def build_star_forest(block: pd.DataFrame) -> pd.DataFrame:
        nodes, indices = np.unique(
            np.concatenate([block["node"], block["root"]]), return_inverse=True
        )
        src, dst = np.split(indices, 2)
        labels = np.arange(len(nodes))
        while (labels[src] != labels[dst]).any():
            np.minimum.at(
                labels,
                np.maximum(labels[src], labels[dst]),
                np.minimum(labels[src], labels[dst]),
            )
            while (labels[labels] != labels).any():
                labels = labels[labels]
        is_non_root = labels != np.arange(len(nodes))
        return pd.DataFrame(
            {"node": nodes[is_non_root], "root": nodes[labels[is_non_root]]}
        )

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, n_edges = [], 0
        for batch in batches:
            block.append(batch)
            n_edges += len(batch)
            if n_edges >= block_edges:
                yield build_star_forest(pd.concat(block))
                block, n_edges = [], 0
        if n_edges:
            yield build_star_forest(pd.concat(block))

    return edges.mapInPandas(merge_partition, edges.schema)
