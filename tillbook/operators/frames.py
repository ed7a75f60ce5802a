"""DataFrame helpers shared by the operators: unions, per-column reports and skew-safe joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.values import quoted

# Number of salt buckets per key: one for each bit of the long used as a bitmask.
_N_SALTS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def explode_entries(
    entries: Mapping[str, Mapping[str, str]], label: str = "column_name"
) -> Column:
    """Generate one row per entry: its name as ``label``, then its aliased SQL expressions."""
    structs = []
    for name, exprs in entries.items():
        escaped_name = name.replace("\\", "\\\\").replace("'", "\\'")
        fields = "".join(f", {sql} AS {quoted(alias)}" for alias, sql in exprs.items())
        structs.append(f"struct('{escaped_name}' AS {label}{fields})")
    return F.expr(f"inline(array({', '.join(structs)}))")


def create_literal_df(
    spark: SparkSession,
    entries: Mapping[str, Mapping[str, str]],
    label: str = "column_name",
) -> DataFrame:
    """Create a DataFrame from SQL literals using ``explode_entries``.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    return spark.range(1, numPartitions=1).select(explode_entries(entries, label))


def aggregate_to_rows(
    rows: DataFrame,
    entries: Mapping[str, Mapping[str, str]],
    label: str = "column_name",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute every entry's aggregates in one pass, returning one row per group and entry."""
    return rows.groupBy(*by).agg(explode_entries(entries, label))


def lookup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join in a way that lets AQE split partitions when ``rows`` is skewed.

    AQE splits a skewed join only if both sides are shuffled for that join and no downstream step
    relies on its partitioning. That fails when ``other`` or the result is grouped by the same keys.
    Adding the keys' hash as an extra join key gives the join its own partitioning.
    Nothing is broadcast unless Spark finds it small enough.
    """
    dtypes = dict(rows.dtypes)
    cast_keys_sql = ", ".join(
        f"try_cast({quoted(key)} AS {dtypes[key]})" for key in keys
    )
    key_hash_sql = f"xxhash64({cast_keys_sql}) AS _route"
    return (
        rows.selectExpr("*", key_hash_sql)
        .join(other.selectExpr("*", key_hash_sql), [*keys, "_route"], how)
        .drop("_route")
    )


def salted_lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join with ``rows`` salted by the hash of ``spread_by``, spreading hot keys over tasks.

    A row of ``other`` is replicated only to the salts its key uses, so rare keys add no extra
    copies. AQE can still split a skewed salt bucket. ``rows`` is read twice, unless
    ``keys_from`` provides a cheaper table with the same keys and ``spread_by``.
    """
    salted_df = _with_salt(rows if keys_from is None else keys_from, spread_by)
    replicated_df = _explode_salts(
        salted_df.groupBy(*keys).agg(_salt_bitmask()).join(other, list(keys))
    )
    return (
        _with_salt(rows, spread_by)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
    spread_by: str,
    having: str = "true",
) -> DataFrame:
    """Add group-level SQL aggregates to each row, keeping the groups that satisfy ``having``.

    Unlike a window, this never moves a whole group into one partition: groups are pre-aggregated
    before the shuffle and joined back as in ``salted_lookup``. Rows with a null key are dropped.
    """
    salted_df = _with_salt(rows, spread_by)
    groups_df = (
        salted_df.groupBy(*keys)
        .agg(_salt_bitmask(), *map(F.expr, agg_exprs))
        .filter(having)
    )
    return salted_df.join(_explode_salts(groups_df), [*keys, "_salt"]).drop("_salt")


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_N_SALTS)))


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")


def _explode_salts(groups_df: DataFrame) -> DataFrame:
    used_salts_sql = (
        f"filter(sequence(0, {_N_SALTS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    return groups_df.withColumn("_salt", F.explode_outer(F.expr(used_salts_sql))).drop(
        "_salts"
    )


def row_count_subquery(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return rows.select(F.count("*")).scalar()
