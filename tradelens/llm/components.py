"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.joins import lookup_join
from tradelens.sources.scratch import materialize

_MAX_BUFFERED_BATCHES = 50


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each buffer of edges so that every non-root node points to the smallest id in its local component."""
    while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(ids))
        while np.not_equal(*(edge_roots := root[indices].reshape(2, -1))).any():
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        is_child = ids[root] != ids
        yield pa.record_batch({"node": ids[is_child], "parent": ids[root][is_child]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract and materialize edges, preserving connectivity. Each edge points from a `node` to a smaller `parent`."""
    src, dst = edges.columns
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return materialize(
        oriented.distinct().mapInArrow(
            _contract_partition_edges, "node long, parent long"
        )
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges as two columns of long ids, return each `node` and its `root`, the smallest id in its component.

    Root nodes have no output row. Each iteration assigns a node its smallest neighbour as parent, shortcuts to that
    neighbour's parent, and rewires its remaining edges (Liu and Tarjan, 2019). Path lengths halve per iteration, and
    high-degree nodes are salted. Between iterations, each task also contracts the edges within its partition.
    """
    edges = _contract_edges(input_edges)
    while True:
        endpoints = edges.unionByName(
            edges.select(F.col("parent").alias("node")), allowMissingColumns=True
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("choice"), F.count("*").alias("degree")
            )
        )
        if nodes.where("choice IS NOT NULL AND degree > 1").isEmpty():
            return edges.withColumnRenamed("parent", "root")
        grandparents = nodes.selectExpr(
            "node AS parent", "coalesce(choice, node) AS above", "degree"
        )
        joined = lookup_join(edges, nodes, "node", fact_count="degree").drop("degree")
        joined = lookup_join(joined, grandparents, "parent", fact_count="degree")
        edges = _contract_edges(
            joined.selectExpr("if(parent = choice, node, choice) AS moving", "above")
        )


def with_root(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    """Add the root of each row's `node` as `output_col`, defaulting to the node itself if it is not in `roots`."""
    joined = df.join(roots.select("node", "root"), "node", "left")
    return joined.withColumn(output_col, F.coalesce("root", "node")).drop("root")
