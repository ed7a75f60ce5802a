"""Write data profiling reports for arbitrary CSV files and for the flat extract."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import (
    discount_flag_mismatch,
    is_amount_mismatch,
    percent_of,
)
from tillbook.functions.values import parse_percent
from tillbook.model import LOADED_COLUMNS, SOURCE_COLUMNS
from tillbook.operators import profile
from tillbook.operators.constraints import count_table_rows
from tillbook.operators.dependencies import find_dependency_violations
from tillbook.operators.frames import create_literal_df
from tillbook.operators.records import ParsedCsvFiles
from tillbook.scratch import materialize, write_and_read
from tillbook.session import run_concurrently
from tillbook.sources.flat_csv import CsvSource

# Grouping sets for the cross-column metrics.
_COLUMN_GROUPS = (
    ["product_id", "product_name", "category"],
    ["customer_id", "email", "country"],
    ["channel", "channel_campaigns"],
)
_GROUPED_COLUMNS = [name for group in _COLUMN_GROUPS for name in group]


@dataclass(frozen=True)
class ProfileReport:
    """Profile of an extract. Each field is written to a directory of the same name.

    ``preview`` holds the first rows in file order. ``columns`` has each column's position, type and
    counts, and whether it is constant or has high or low cardinality. ``metrics`` has a count and
    its percentage of all rows per ``metric`` and ``subject`` (a column, or the whole 'extract').
    """

    preview: DataFrame
    columns: DataFrame
    metrics: DataFrame


@dataclass(frozen=True)
class FileProfileReport:
    """Profile of files with unknown schemas. Each field is written to a directory of the same name.

    ``files`` has each file's row and column counts, and ``preview`` has its first records.
    ``columns`` has each column's inferred type, missing value counts and cardinality.
    """

    files: DataFrame
    preview: DataFrame
    columns: DataFrame

    def shows_one_extract(self) -> bool:
        """Check that all files share a header with every loaded column and no duplicate names."""
        headers = self.files.select("names").distinct().take(2)
        names = headers[0].names if len(headers) == 1 else []
        return set(LOADED_COLUMNS) <= set(names) and len(set(names) - {""}) == len(
            names
        )


def profile_files(lines: DataFrame, report_dir: str) -> FileProfileReport:
    """Profile each CSV file from its numbered lines, assuming no schema and keeping all columns."""
    parsed_files = ParsedCsvFiles(lines)
    preview, columns = run_concurrently(
        lines.sparkSession,
        lambda: write_and_read(parsed_files.first_records(), f"{report_dir}/preview"),
        lambda: write_and_read(parsed_files.column_profiles(), f"{report_dir}/columns"),
    )
    file_stats = parsed_files.headers.join(
        columns.filter("column_position = 1"), "file_name"
    ).selectExpr("file_name", "n_rows", "size(names) AS n_columns", "names")
    return FileProfileReport(
        write_and_read(file_stats, f"{report_dir}/files"), preview, columns
    )


def profile_csv(
    spark: SparkSession, source: CsvSource, report_dir: str
) -> ProfileReport:
    """Profile a CSV extract, leaving dates as text. The CSV is parsed once into a columnar copy."""
    return write_profile(materialize(source.read_typed(spark)), report_dir)


def write_profile(df: DataFrame, report_dir: str) -> ProfileReport:
    """Profile extract rows that already have numbers cast and null markers replaced with null."""
    source_df = df.selectExpr(*SOURCE_COLUMNS)
    combinations = materialize(_count_group_combinations(source_df))
    preview, columns, cross_column_metrics = run_concurrently(
        df.sparkSession,
        lambda: write_and_read(profile.get_first_rows(df), f"{report_dir}/preview"),
        lambda: write_and_read(
            _describe_columns(source_df, combinations), f"{report_dir}/columns"
        ),
        lambda: materialize(_compute_cross_column_metrics(combinations)),
    )
    metrics = write_and_read(
        _build_metrics(columns, cross_column_metrics), f"{report_dir}/metrics"
    )
    return ProfileReport(preview, columns, metrics)


def _build_row_checks() -> dict[str, Column]:
    return {
        "equal_prices": F.expr("original_price = catalog_price"),
        "amount_mismatches": is_amount_mismatch(),
        "flag_mismatches": discount_flag_mismatch(
            parse_percent("discount_percent")
        ).isNotNull(),
    }


def _count_group_combinations(source_df: DataFrame) -> DataFrame:
    """Count rows (``n``) and row check matches per value combination of each group, in one scan.

    Every row is counted once per grouping set, with the other sets' columns null.
    """
    checks = _build_row_checks()
    return (
        source_df.withColumns(checks)
        .groupingSets(_COLUMN_GROUPS, *_GROUPED_COLUMNS)
        .agg(
            (F.grouping("channel") == 0).alias("is_channel_pair"),
            F.count("*").alias("n"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )


def _describe_columns(source_df: DataFrame, combinations: DataFrame) -> DataFrame:
    column_metadata = {
        name: {"column_position": str(position), "column_type": f"'{data_type}'"}
        for position, (name, data_type) in enumerate(source_df.dtypes, start=1)
    }
    grouped_counts = profile.compute_distinct_counts(
        combinations.select(*_GROUPED_COLUMNS, "n"), weight="n"
    )
    counts = profile.compute_distinct_counts(
        source_df.drop(*_GROUPED_COLUMNS)
    ).unionByName(
        grouped_counts.withColumn("n_rows", F.expr(f"n_rows DIV {len(_COLUMN_GROUPS)}"))
    )
    return (
        create_literal_df(source_df.sparkSession, column_metadata)
        .join(counts.drop("match_chance"), "column_name")
        .withColumns(
            {
                "is_constant": F.expr("n_distinct = 1"),
                "band": profile.classify_cardinality(),
            }
        )
    )


def _compute_cross_column_metrics(combinations: DataFrame) -> DataFrame:
    """Return ``metric`` and ``n`` for the metrics that span multiple columns."""
    totals = combinations.filter("is_channel_pair").selectExpr(
        "count(*) AS channel_pairs",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _build_row_checks()),
    )
    violations = {
        "unstable_products": find_dependency_violations(
            combinations,
            "product_id",
            {"product_name": "n_names", "category": "n_categories"},
        ),
        "unstable_customers": find_dependency_violations(
            combinations, "customer_id", {"email": "n_emails", "country": "n_countries"}
        ),
    }
    return totals.unpivot([], None, "metric", "n").union(count_table_rows(violations))


def _build_metrics(
    column_profiles: DataFrame, cross_column_metrics: DataFrame
) -> DataFrame:
    column_metrics = column_profiles.selectExpr(
        "column_name AS subject",
        "non_null",
        "n_rows - non_null AS missing",
        "n_distinct AS `distinct`",
    ).unpivot("subject", None, "metric", "n")
    totals = column_profiles.selectExpr(
        "max(n_rows) AS rows",
        "count(*) AS columns",
        "count_if(is_constant) AS constant_columns",
    )
    extract_metrics = totals.unpivot([], None, "metric", "n").union(
        cross_column_metrics
    )
    is_row_metric = ~F.col("metric").isin("columns", "constant_columns")
    pct = F.when(is_row_metric, percent_of("n", totals.select("rows").scalar()))
    return column_metrics.unionByName(
        extract_metrics.withColumn("subject", F.lit("extract"))
    ).select("metric", "subject", "n", pct.alias("pct"))
