"""Exact profiling of a flat table: structure, cardinality, missing values and redundancy.

Unless documented otherwise, each function profiles every column of the input DataFrame and expects
missing values to be null already (see ``conform.replace_markers_with_null``).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import percent_of
from tillbook.functions.values import fingerprint_sql, is_missing_sql, quoted
from tillbook.model import SOURCE_COLUMNS, TABLES
from tillbook.operators.frames import (
    aggregate_to_rows,
    create_literal_df,
    union_with_label,
)
from tillbook.operators.ranking import with_global_row_number

# Thresholds for distinct count as a percentage of row count. A column above the high threshold is
# an identifier; one below the low threshold is categorical.
HIGH_CARDINALITY_PCT = 90
LOW_CARDINALITY_PCT = 10


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def get_first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``line_no``.

    The line numbers are read from that column alone, so the full-row scan can skip almost all data.
    """
    first_line_nos = [
        row.line_no for row in df.select("line_no").orderBy("line_no").take(n)
    ]
    return df.filter(F.col("line_no").isin(first_line_nos)).orderBy("line_no").limit(n)


def get_column_info(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type and non-null count."""
    return aggregate_to_rows(
        df,
        {
            name: {
                "column_position": str(position),
                "column_type": f"'{data_type}'",
                "non_null": f"count({quoted(name)})",
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        },
    )


def compute_distinct_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute ``n_rows``, ``non_null``, ``n_distinct`` and ``match_chance`` per column in one scan.

    ``match_chance`` is the probability that two values drawn at random from the column are equal.
    The data is unpivoted and shuffled as narrow (column, value) pairs. Multiple ``count_distinct``
    calls would shuffle one copy of the whole row per column.

    For pre-aggregated input, ``weight`` names the column holding each group's row count.
    """
    columns = [name for name in df.columns if name != weight]
    values_sql = ", ".join(f"string({quoted(name)})" for name in columns)
    weight_exprs = [f"{quoted(weight)} AS n"] if weight else []
    counts_df = (
        df.selectExpr(
            *weight_exprs, f"posexplode(array({values_sql})) AS (place, value)"
        )
        .groupBy("place", "value")
        .agg((F.sum("n") if weight else F.count("*")).alias("n"))
        .withColumn("n_values", F.expr("IF(value IS NULL, NULL, n)"))
        .groupBy("place")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n_values) AS non_null"),
            F.expr("count(n_values) AS n_distinct"),
            F.expr("sum(pow(n_values, 2)) / pow(sum(n_values), 2) AS match_chance"),
        )
    )
    positions = {
        name: {"place": str(position)} for position, name in enumerate(columns)
    }
    return (
        create_literal_df(df.sparkSession, positions)
        .join(counts_df, "place", "left")
        .fillna(0, ["n_rows", "non_null", "n_distinct"])
        .drop("place")
    )


def classify_cardinality(
    high_pct: float = HIGH_CARDINALITY_PCT, low_pct: float = LOW_CARDINALITY_PCT
) -> Column:
    """Return 'high' or 'low' if ``n_distinct`` is strictly beyond that percentage of ``n_rows``."""
    return F.expr(f"""CASE WHEN 100 * n_distinct > {high_pct} * n_rows THEN 'high'
                 WHEN 100 * n_distinct < {low_pct} * n_rows THEN 'low' END""")


def profile_cardinality(
    df: DataFrame,
    high_pct: float = HIGH_CARDINALITY_PCT,
    low_pct: float = LOW_CARDINALITY_PCT,
) -> DataFrame:
    """Return each column's distinct count, distinct percentage, cardinality band and rank."""
    return compute_distinct_counts(df).select(
        "column_name",
        "n_distinct",
        percent_of("n_distinct", "n_rows").alias("pct"),
        classify_cardinality(high_pct, low_pct).alias("band"),
        _rank_by_count("n_distinct"),
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Rank columns with missing values, most first. Expects null markers to still be text."""
    agg_exprs = {}
    for name, data_type in df.dtypes:
        is_null = f"{quoted(name)} IS NULL"
        is_missing = (
            is_missing_sql(name)
            if data_type in ("string", "float", "double")
            else is_null
        )
        agg_exprs[name] = {
            "n_missing": f"count_if({is_missing})",
            "n_markers": f"count_if({is_missing}) - count_if({is_null})",
            "n_rows": "count(*)",
        }
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    stringified_df = df.withColumns(
        {name: F.expr(f"string({quoted(name)})") for name in float_cols}
    )
    return (
        aggregate_to_rows(stringified_df, agg_exprs)
        .filter("n_missing > 0")
        .select(
            "column_name",
            "n_missing",
            "n_markers",
            percent_of("n_missing", "n_rows").alias("pct"),
            _rank_by_count("n_missing"),
        )
    )


def _rank_by_count(count_col: str) -> Column:
    """Rank by ``count_col``, descending. The window sees only one row per profiled column."""
    return (
        F.row_number()
        .over(Window.orderBy(F.desc(count_col), "column_name"))
        .alias("place")
    )


def compute_missing_rate_drift(
    df: DataFrame, date_col: str, baseline_days: int = 7, threshold_points: int = 10
) -> DataFrame:
    """Compare each column's daily missing rate with its pooled rate over the preceding days."""
    agg_exprs = {
        name: {"n_rows": "count(*)", "n_missing": f"count(*) - count({quoted(name)})"}
        for name in df.columns
        if name != date_col
    }
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-baseline_days, -1)
    )
    # Cross-multiply in decimals so that an increase of exactly threshold_points raises no alert.
    n_rows, n_missing = (
        F.col(name).cast("decimal(19, 0)") for name in ("n_rows", "n_missing")
    )
    scaled_increase = n_missing * F.col("rows_before") - n_rows * F.col(
        "missing_before"
    )
    exceeds_threshold = (
        scaled_increase * 100 > n_rows * F.col("rows_before") * threshold_points
    )
    return (
        aggregate_to_rows(df, agg_exprs, by=[date_col])
        .withColumns(
            {
                "rows_before": F.sum("n_rows").over(baseline_window),
                "missing_before": F.sum("n_missing").over(baseline_window),
            }
        )
        .select(
            date_col,
            "column_name",
            "n_rows",
            "n_missing",
            percent_of("n_missing", "n_rows").alias("pct"),
            percent_of("missing_before", "rows_before").alias("baseline_pct"),
            F.coalesce(exceeds_threshold, F.lit(False)).alias("alert"),
        )
    )


def compute_equality_rate(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return one row with the match rate of two columns. A null on either side is a mismatch."""
    return (
        df.selectExpr(
            "count(*) AS n_rows", f"{_count_equal_sql(left_col, right_col)} AS n_equal"
        )
        .withColumn("pct", percent_of("n_equal", "n_rows"))
        .withColumn("label", F.expr("int(bround(pct)) || ' %'"))
    )


def classify_columns(
    df: DataFrame, suspected_duplicates: Mapping[str, str] | None = None
) -> DataFrame:
    """Label each column 'constant', 'duplicate' (equal to its suspected duplicate) or 'keep'.

    A column with one distinct non-null value is constant; an all-null column is not. Comparing the
    minimum and maximum hash detects this without a distinct count and the shuffle it requires.
    """
    hash_exprs, agg_exprs = [], {}
    for i, name in enumerate(df.columns):
        other_col = (suspected_duplicates or {}).get(name)
        hash_exprs.append(f"{fingerprint_sql(name)} AS _h{i}")
        agg_exprs[name] = {
            "constant": f"min(_h{i}) = max(_h{i})",
            "n_equal": (
                _count_equal_sql(name, other_col) if other_col else "bigint(NULL)"
            ),
            "n_rows": "count(*)",
        }
    verdict_sql = """CASE WHEN constant THEN 'constant'
                      WHEN n_equal = n_rows AND n_rows > 0 THEN 'duplicate' ELSE 'keep' END"""
    return aggregate_to_rows(df.selectExpr("*", *hash_exprs), agg_exprs).select(
        "column_name",
        F.expr(verdict_sql).alias("verdict"),
        percent_of("n_equal", "n_rows").alias("equal_pct"),
    )


def _count_equal_sql(left_col: str, right_col: str) -> str:
    return f"count_if({quoted(left_col)} = {quoted(right_col)})"


def profile_key_uniqueness(
    df: DataFrame, candidate_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute uniqueness and null statistics for each candidate key."""

    def profile_key(columns: Sequence[str]) -> DataFrame:
        all_non_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
        return (
            df.groupBy(*map(quoted, columns))
            .agg(F.count("*").alias("_n"))
            .selectExpr(
                "coalesce(sum(_n), 0) AS n_rows",
                f"coalesce(sum(IF({all_non_null}, 0, _n)), 0) AS n_null_rows",
                f"count_if({all_non_null}) AS n_keys",
                f"coalesce(max(IF({all_non_null}, _n, 0)), 0) AS max_rows_per_key",
            )
        )

    results = {",".join(columns): profile_key(columns) for columns in candidate_keys}
    return union_with_label(results, "candidate").withColumn(
        "is_unique", F.expr("n_keys = n_rows")
    )


def count_entities(extract_df: DataFrame) -> DataFrame:
    """Return each model table's distinct key count in the extract, and its column count."""
    entities = {
        table.key: {"entity": f"'{table.name}'", "n_columns": str(len(table.fields))}
        for table in TABLES
    }
    return (
        compute_distinct_counts(extract_df.select(*entities))
        .join(create_literal_df(extract_df.sparkSession, entities), "column_name")
        .selectExpr("entity", "n_rows", "n_distinct AS n_keys", "n_columns")
    )


def measure_redundancy(extract_df: DataFrame) -> DataFrame:
    """Measure each entity's duplication rate and the percentage of cells saved by normalizing."""
    flat_cell_count_sql = f"{len(SOURCE_COLUMNS)} * n_rows"
    return count_entities(extract_df).selectExpr(
        "entity",
        "n_rows",
        "n_keys",
        "100 * (1 - try_divide(n_keys, n_rows)) AS repeated_pct",
        "n_keys * n_columns AS cells",
        f"100 * (1 - try_divide(sum(n_keys * n_columns) OVER (), {flat_cell_count_sql})) AS saved_pct",
    )


def count_value_combinations(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts, numbered in ascending order with nulls last."""
    columns = [quoted(name) for name in df.columns]
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("n_rows"))
    return with_global_row_number(
        counts_df, [F.asc_nulls_last(name) for name in columns]
    )
