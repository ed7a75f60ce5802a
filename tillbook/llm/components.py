"""Connected components of the document graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import map_groups
from tillbook.operators.graph import find_connected_components

EDGES_PER_BLOCK = 500_000


def find_component_roots(
    links: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is a materialized edge list with columns ``a`` and ``b``. Root nodes are omitted from
    the result. Bounded-size blocks of edges are first contracted to star graphs locally, which
    reduces the work in the distributed iterations.
    """
    n_blocks = links.count() // edges_per_block + 1
    blocks_df = links.withColumn("block", F.pmod(F.xxhash64("a", "b"), F.lit(n_blocks)))
    return find_connected_components(
        map_groups(blocks_df, ["block"], _contract_to_stars, "node long, root long")
    )


def _contract_to_stars(links: pa.Table) -> list[np.ndarray]:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return [nodes, nodes[parent]]
