"""Graph algorithms over linked ids, with iteration counts logarithmic in the path length.

Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import lookup
from tillbook.scratch import materialize, materialize_and_count

# Each pass multiplies the distance covered by this value plus one.
_JUMPS_PER_PASS = 3


def resolve_chains(links_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Follow each ``old_id`` to ``new_id`` chain to its end, returning ``final_id`` and ``hops``.

    ``links_df`` must have one row per scope and old id. A path that is part of a cycle or leads
    into one is flagged ``circular``, with null in both columns.

    Uses pointer jumping. Terminating paths occur at every length up to the longest, so once a pass
    resolves no new path, all remaining paths are circular.
    """
    paths_df, n_unresolved = materialize_and_count(
        links_df.selectExpr(
            *scope, "old_id", "new_id AS reached", "1L AS hops", "true AS open"
        ),
        F.col("open"),
    )
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        successors_df = paths_df.toDF(
            *scope, "reached", "next_reached", "next_hops", "next_open"
        )
        active_df = paths_df.filter("open")
        for _ in range(_JUMPS_PER_PASS):
            active_df = lookup(
                active_df, successors_df, [*scope, "reached"]
            ).selectExpr(
                *scope,
                "old_id",
                "coalesce(next_reached, reached) AS reached",
                "hops + coalesce(next_hops, 0) AS hops",
                "next_open IS TRUE AS open",
            )
        prev_n_unresolved = n_unresolved
        paths_df, n_unresolved = materialize_and_count(
            active_df.unionByName(paths_df.filter("NOT open")), F.col("open")
        )
    return paths_df.selectExpr(
        *scope,
        "old_id",
        "IF(open, NULL, reached) AS final_id",
        "IF(open, NULL, hops) AS hops",
        "open AS circular",
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its connected component.

    ``edges_df`` has two columns of node ids. Roots have no row of their own. Uses the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). A node's neighbors are only aggregated, never collected in a single task.
    """
    edges_df = materialize(
        edges_df.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_forest_of_stars(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def _min_lower_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the minimum of the node and its neighbors."""
    min_neighbors_df = _min_lower_neighbors(edges_df).toDF("low", "lowest")
    return lookup(edges_df, min_neighbors_df, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the minimum among them."""
    return (
        lookup(edges_df, _min_lower_neighbors(edges_df), ["high"], "inner")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has exactly one neighbor."""
    return (
        edges_df.selectExpr("stack(2, high, true, low, false) AS (node, looks_down)")
        .groupBy("node")
        .agg(F.expr("bool_or(looks_down) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
