"""Exact top-k search by inner product over quantized embeddings.

Queries and data are hash-partitioned by id into blocks of bounded size, so clusters of identical
vectors cannot cause skew. Each pair of blocks is searched with cover trees in a single task, which
emits only its top k rows per query.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.cover_tree import NO_SCORE, DualTreeSearch
from tillbook.llm.documents import select_with_id
from tillbook.llm.tasks import ship_package

BLOCK_ROWS = 8192


def top_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantized to
    ``floor(scale * x)``, so scores are exact integers; vectors large enough to overflow a long
    raise an error. Ties are broken by the smaller id, and the query's own id is excluded.

    Null vectors and vectors with a null or non-finite component are skipped. Shorter vectors,
    including empty ones, are zero-padded. Duplicate rows count once. Rows with a null id and extra
    columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df, data_df = (
        select_with_id(df, "embedding", key="vec_id") for df in (queries_df, data_df)
    )
    n_query_blocks, n_data_blocks = (
        df.count() // block_rows + 1 for df in (queries_df, data_df)
    )

    def search_tile(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        dimension = max(_max_dimension(query_block), _max_dimension(data_block))
        query_ids, query_vectors = _quantize_vectors(query_block, scale, dimension)
        data_ids, data_vectors = _quantize_vectors(data_block, scale, dimension)
        columns = [np.empty(0, np.int64)] * 3
        if len(query_ids) and len(data_ids):
            top_k = DualTreeSearch(query_ids, query_vectors, data_ids, data_vectors, k)
            has_score = top_k.scores != NO_SCORE
            columns = [
                query_ids[np.nonzero(has_score)[0]],
                top_k.ids[has_score],
                top_k.scores[has_score],
            ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    ship_package(data_df.sparkSession)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _replicate_to_tiles(
            queries_df, "query_block", n_query_blocks, "data_block", n_data_blocks
        )
        .cogroup(
            _replicate_to_tiles(
                data_df, "data_block", n_data_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
):
    """Hash each row to a block, replicate it per block of the other side, and group by tile."""
    return (
        df.filter("embedding IS NOT NULL")
        .withColumn(block_col, F.pmod(F.hash("vec_id"), F.lit(n_blocks)))
        .withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        .groupBy("query_block", "data_block")
    )


def _max_dimension(block: pa.Table) -> int:
    return pc.max(pc.list_value_length(block["embedding"])).as_py() or 1


def _quantize_vectors(
    block: pa.Table, scale: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids of the valid vectors and their quantized values as a float matrix."""
    lengths = pc.list_value_length(block["embedding"]).to_numpy()
    components = pc.list_flatten(block["embedding"]).cast(pa.float64()).to_numpy()
    vectors = np.zeros((len(lengths), dimension))
    vectors[np.arange(dimension) < lengths[:, None]] = components
    valid_indices = np.flatnonzero(np.isfinite(vectors).all(axis=1))
    ids, first_indices = np.unique(
        block["vec_id"].to_numpy()[valid_indices], return_index=True
    )
    return ids, np.floor(scale * vectors[valid_indices[first_indices]])
