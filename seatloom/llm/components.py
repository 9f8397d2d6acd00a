"""Finds the connected components of a large sparse graph by contracting it in chunks.

Each pass hash-partitions the edges into chunks of bounded size and contracts every component within a chunk to a star
rooted at its smallest node. This removes the redundant edges of dense clusters in one step. Overlapping stars from
different chunks are then merged with joins, which need a logarithmic number of passes even for long chains.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.operators.graphs import connected_components
from seatloom.operators.relational import lookup
from seatloom.scratch import materialize

EDGES_PER_CHUNK = 1 << 20


def find_connected_components(
    links: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` to its component's smallest node, `root`. `links` holds distinct edges as two bigint columns."""
    links = materialize(links.toDF("one", "other"))
    n_chunks = max(math.ceil(links.count() / edges_per_chunk), 1)
    chunks = links.withColumn(
        "piece", F.pmod(F.xxhash64("one", "other"), F.lit(n_chunks))
    )
    stars = materialize(
        chunks.groupBy("piece").applyInArrow(_contract_to_stars, "node long, root long")
    )
    if n_chunks == 1:
        return stars
    # Every root is also a node of its own star, so stars that share any node are merged.
    components = connected_components(stars.toDF("node", "key"))
    roots = components.groupBy("group").agg(F.min("node").alias("root"))
    return materialize(lookup(components, roots, ["group"]).select("node", "root"))


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Run union-find with path compression, attaching each edge's larger root to the smaller until convergence."""
    nodes, endpoints = np.unique(
        np.stack([links["one"].to_numpy(), links["other"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "root": nodes[parent]})
