"""Functional dependency and key discovery on a flat table, used to guide normalization.

Missing values must already be null. Null dependent values do not count as violations.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import percent_of
from tillbook.functions.values import fingerprint_sql, quoted
from tillbook.operators.frames import (
    aggregate_to_rows,
    create_literal_df,
    explode_entries,
    union_all,
)
from tillbook.scratch import materialize

# Bytes of input that a task pre-aggregates at a time, regardless of partition size.
CHUNK_BYTES = 64 << 20
# Target and maximum size of the aggregation state per task after the shuffle.
STATE_BYTES = 128 << 20
MAX_STATE_BYTES = 512 << 20
# Per-group overhead on top of the aggregates: a short key and its hash table entry.
_KEY_BYTES = 80
# Marks conflicting values. It is odd because a conflict implies multiple rows, and it is the
# smallest odd long so that it sorts below the value hashes.
_CONFLICT_SENTINEL = -(2**63) + 1


def find_dependency_violations(
    rows: DataFrame,
    key: str,
    count_aliases: Mapping[str, str],
    tested: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys that have more than one distinct value in any ``tested`` column.

    ``count_aliases`` maps each column to the alias of its distinct count. All of these columns are
    tested by default.
    """
    return (
        rows.select(key, *count_aliases)
        .dropna(subset=key)
        .distinct()
        .groupBy(key)
        .agg(
            *(
                F.count_distinct(name).alias(alias)
                for name, alias in count_aliases.items()
            )
        )
        .filter(
            " OR ".join(
                f"{quoted(count_aliases[name])} > 1" for name in tested or count_aliases
            )
        )
    )


def count_dependency_violations(
    rows: DataFrame, determinants: Sequence[str], count_tested: bool = False
) -> DataFrame:
    """Test every determinant against every other column, in one scan and one large shuffle.

    ``n_groups`` counts the determinant's distinct values, and ``n_violating`` those with multiple
    dependent values, compared by hash. With ``count_tested``, ``n_tested`` counts the groups where
    a violation is possible: those with at least two non-null dependent rows. Calling this function
    eagerly scans the determinant columns to size the shuffle.
    """
    predicates = {
        "n_violating": f"min({{0}}) = {_CONFLICT_SENTINEL} OR (min({{0}}) | 1) < (max({{0}}) | 1)"
    }
    if count_tested:
        predicates["n_tested"] = "count({0}) > 1 OR (max({0}) & 1) = 1"
    hash_cols = {name: f"_h{i}" for i, name in enumerate(rows.columns)}
    flag_exprs = [
        f"{sql.format(h)} AS {metric}{h}"
        for h in hash_cols.values()
        for metric, sql in predicates.items()
    ]
    # The aggregation state is several times larger than its input, so build it after the shuffle.
    # An explicit partition count stops AQE from coalescing partitions by their small shuffle size.
    n_aggregates = len(hash_cols) * (3 if count_tested else 2)
    n_partitions = _estimate_num_partitions(
        rows, determinants, _KEY_BYTES + 8 * n_aggregates
    )
    groups_df = (
        _summarize_chunks(rows, determinants, hash_cols)
        .repartition(n_partitions, "place", "value")
        .groupBy("place", "value")
        .agg(*map(F.expr, flag_exprs))
    )
    count_exprs = {
        name: {"n_groups": "count(*)"}
        | {metric: f"count_if({metric}{h})" for metric in predicates}
        for name, h in hash_cols.items()
    }
    counts_df = aggregate_to_rows(
        groups_df, count_exprs, label="dependent", by=["place"]
    )
    determinant_indexes = {
        name: {"place": str(index)} for index, name in enumerate(determinants)
    }
    pairs_df = (
        create_literal_df(rows.sparkSession, determinant_indexes, "determinant")
        .select("*", explode_entries({name: {} for name in rows.columns}, "dependent"))
        .filter("determinant <> dependent")
    )
    return (
        pairs_df.join(counts_df, ["place", "dependent"], "left")
        .fillna(0)
        .select("determinant", "dependent", "n_groups", *predicates)
    )


def _estimate_num_partitions(
    rows: DataFrame, determinants: Sequence[str], bytes_per_group: int
) -> int:
    """Estimate how many partitions are needed to aggregate the determinants without spilling.

    Above Spark's bypass merge threshold, shuffle writers sort their output and can spill too. So
    partitions may grow from ``STATE_BYTES`` to ``MAX_STATE_BYTES`` before their count exceeds it.
    """
    spark = rows.sparkSession
    cardinality_exprs = [
        f"approx_count_distinct({fingerprint_sql(name)})" for name in determinants
    ]
    n_bytes = bytes_per_group * sum(rows.selectExpr(*cardinality_exprs).first())
    threshold = spark.sparkContext.getConf().get(
        "spark.shuffle.sort.bypassMergeThreshold", "200"
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        min(ceil(n_bytes / STATE_BYTES), int(threshold)),
        ceil(n_bytes / MAX_STATE_BYTES),
    )


def _summarize_chunks(
    rows: DataFrame, determinants: Sequence[str], hash_cols: Mapping[str, str]
) -> DataFrame:
    """Pre-aggregate each chunk of rows by determinant index (``place``) and ``value``.

    Every other column is encoded as one long: null if it has no values, ``_CONFLICT_SENTINEL`` if
    they differ, and otherwise the value's hash with the lowest bit indicating multiple rows. This
    reduces a hot key to one row per chunk.
    """
    key_cols = [f"_v{index}" for index in range(len(determinants))]

    def encode_summary(groups: pa.Table, h: str) -> pa.ChunkedArray:
        min_hash, max_hash = groups[f"{h}_min_max"].flatten()
        has_multiple_rows = pc.greater(groups[f"{h}_count"], 1).cast(pa.int64())
        flagged_hash = pc.bit_wise_or(pc.bit_wise_and(min_hash, -2), has_multiple_rows)
        return pc.if_else(
            pc.equal(min_hash, max_hash), flagged_hash, _CONFLICT_SENTINEL
        )

    def summarize_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        for index, (determinant, key) in enumerate(
            zip(determinants, key_cols, strict=True)
        ):
            dependent_cols = [h for name, h in hash_cols.items() if name != determinant]
            aggregations = [
                (h, func) for h in dependent_cols for func in ("min_max", "count")
            ]
            groups = chunk.group_by(key, use_threads=False).aggregate(aggregations)
            nulls = pa.nulls(len(groups), pa.int64())
            columns = {
                "place": pa.repeat(pa.scalar(index, pa.int32()), len(groups)),
                "value": groups[key],
                **{
                    h: encode_summary(groups, h) if h in dependent_cols else nulls
                    for h in hash_cols.values()
                },
            }
            yield from pa.table(columns).to_batches(max_chunksize=10_000)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= CHUNK_BYTES:
                yield from summarize_chunk(pa.Table.from_batches(buffer))
                buffer, n_bytes = [], 0
        if buffer:
            yield from summarize_chunk(pa.Table.from_batches(buffer))

    hashed_df = rows.selectExpr(
        *(
            f"string({quoted(name)}) AS {key}"
            for name, key in zip(determinants, key_cols, strict=True)
        ),
        *(f"{fingerprint_sql(name)} AS {h}" for name, h in hash_cols.items()),
    )
    schema = ", ".join(
        ["place int", "value string", *(f"{h} long" for h in hash_cols.values())]
    )
    return hashed_df.mapInArrow(summarize_partition, schema).filter("value IS NOT NULL")


def find_minimal_keys(rows: DataFrame, min_pct: float = 90) -> DataFrame:
    """Return the minimal column sets whose distinct count exceeds ``min_pct`` percent of the rows.

    Null counts as a value here. The search is level-wise, with one pass per set size. A set is
    pruned if it contains a key, or if splitting it in two gives distinct counts whose product does
    not exceed the threshold.
    """
    rows = materialize(rows)
    n_rows = rows.count()
    threshold = n_rows * min_pct / 100
    upper_bounds: dict[frozenset[str], int] = {}
    level_dfs = []
    for size in range(1, len(rows.columns) + 1):
        keys = [columns for columns, n in upper_bounds.items() if n > threshold]
        candidates = [
            columns
            for columns in map(frozenset, combinations(rows.columns, size))
            if not any(key <= columns for key in keys)
        ]
        upper_bounds |= {
            columns: _distinct_upper_bound(columns, upper_bounds, n_rows)
            for columns in candidates
        }
        sets_to_count = [
            columns
            for columns in candidates
            if size == 1 or upper_bounds[columns] > threshold
        ]
        if sets_to_count:
            level_dfs.append(
                materialize(_count_distinct_combinations(rows, sets_to_count))
            )
            upper_bounds |= {
                frozenset(row.names): row.n_distinct for row in level_dfs[-1].collect()
            }
    return (
        union_all(level_dfs)
        .filter(F.col("n_distinct") > threshold)
        .select(
            F.array_join("names", ",").alias("key_columns"),
            F.size("names").alias("n_columns"),
            "n_distinct",
            percent_of("n_distinct", F.lit(n_rows)).alias("pct"),
        )
    )


def _distinct_upper_bound(
    columns: frozenset[str], upper_bounds: Mapping[frozenset[str], int], n_rows: int
) -> int:
    split_bounds = [
        n * upper_bounds[columns - subset]
        for subset, n in upper_bounds.items()
        if subset < columns
    ]
    return min([n_rows, *split_bounds])


def _count_distinct_combinations(
    rows: DataFrame, column_sets: Sequence[frozenset[str]]
) -> DataFrame:
    """Return one row per column set, with its sorted ``names`` and its ``n_distinct`` count."""
    grouping_cols = sorted(frozenset().union(*column_sets))
    name_exprs = [F.when(F.grouping(name) == 0, F.lit(name)) for name in grouping_cols]
    return (
        rows.groupingSets([sorted(columns) for columns in column_sets], *grouping_cols)
        .agg(F.concat_ws("\0", *name_exprs).alias("names"))
        .groupBy("names")
        .agg(F.count("*").alias("n_distinct"))
        .withColumn("names", F.split("names", "\0"))
    )
