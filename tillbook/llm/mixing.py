"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

A word budget is allocated across sources by weight. Each source is capped at a maximum number of
epochs, and any excess is redistributed to the uncapped sources in proportion to their weights.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    quoted_columns,
    select_with_id,
    filter_documents_by_id,
    unique_column_name,
)
from tillbook.operators.ranking import with_global_row_number
from tillbook.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Each source is hashed into 2**12 blocks for sampling, so that no task sorts an entire source.
_BLOCK_BITS = 12


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weights`` is either a mapping of source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order. ``budget`` is the mix size as a
    multiple of the corpus size. The result has ``doc_id``, ``size`` in words, ``source_size``, the
    source's ``target``, the number of words ``taken``, ``copies`` and ``source``.

    Every document is included once per full epoch of its source. For the remaining partial epoch,
    documents are sampled in a seeded order while doing so brings the source closer to its target,
    so the error is at most half a document. The sampling order depends only on the ids and seed.

    A null source is treated as its own source and sorts last. Null or blank text has size 0 and is
    never sampled. Duplicate rows are counted separately. If every source reaches its cap, the mix
    stays under budget. Rows with a null id and extra columns are ignored, and empty input returns
    no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, budget or epochs"
        )
    doc_sizes = materialize(
        select_with_id(
            docs,
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    ).selectExpr(
        "*",
        "IF(source IS NULL, '1', concat('0', source)) AS source_key",
        f"xxhash64({int(seed)}L, doc_id) AS draw",
        f"shiftright(draw, {64 - _BLOCK_BITS}) AS block",
    )
    block_sizes = materialize(
        doc_sizes.groupBy("source_key", "block").agg(F.sum("size").alias("words"))
    )
    source_sizes = block_sizes.groupBy("source_key").agg(
        F.sum("words").alias("source_size")
    )
    targets = allocate_targets(
        materialize(_assign_weights(source_sizes, weights)), budget, max_epochs
    )

    block_offset = F.sum("words").over(
        _cumulative_window(["source_key"], ["block"])
    ) - F.col("words")
    quotas = block_sizes.withColumn("before_block", block_offset).join(
        targets, "source_key"
    )
    running_size = F.sum("size").over(
        _cumulative_window(["source_key", "block"], ["draw", "doc_id", "size"])
    )
    full_epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    in_partial_epoch = (
        F.col("before_block") + running_size - F.col("size") / 2 < remainder
    )
    copies = F.when(
        F.col("size") > 0, full_epochs + in_partial_epoch.cast("long")
    ).otherwise(0)
    return (
        doc_sizes.join(quotas, ["source_key", "block"])
        .withColumn("copies", copies)
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )
    )


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count for each source, given its ``source_size`` and ``weight``.

    The water level is the number of words per unit of weight. Each iteration fixes the sources that
    have reached their cap and redistributes the remaining budget among the others. The level never
    decreases, so the loop ends once no new source is capped. Each iteration collects a single row
    to the driver.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    water_level, n_capped = 0.0, -1
    while True:
        is_capped = weight * water_level >= cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "full_words"
            ),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,15)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            return sources.withColumn("target", F.least(cap, weight * water_level))
        n_capped = stats.n_full
        water_level = (budget * stats.words - max_epochs * stats.full_words) / float(
            stats.open_weight
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with each document repeated per ``plan`` and all columns kept."""
    copies_col = unique_column_name(docs, "copies")
    sampled = materialize(plan.filter("copies > 0").select("doc_id", "copies"))
    return (
        filter_documents_by_id(docs, sampled)
        .join(
            sampled.groupBy("doc_id").agg(F.sum("copies").alias(copies_col)), "doc_id"
        )
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), F.col(copies_col))))
        .select(*quoted_columns(docs))
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.lit(["1" if source is None else f"0{source}" for source in weights])
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        weight = F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        return sources.withColumn("weight", weight)
    index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight_array = F.lit([float(weight) for weight in weights])
    return (
        with_global_row_number(sources, [F.col("source_key")])
        .withColumn("weight", weight_array[index])
        .drop("place")
    )


def _cumulative_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
