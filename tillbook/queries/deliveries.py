"""Jobs that parse and validate incoming CSV files whose schemas vary from file to file."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.faults import count_unconvertible
from tillbook.model import LOADED_COLUMNS
from tillbook.operators.conform import cast_columns
from tillbook.operators.constraints import count_domain_violations
from tillbook.operators.records import ParsedCsvFiles
from tillbook.plans.profile_report import profile_files
from tillbook.queries.common import resolve_output_dir
from tillbook.sources import dataset


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse source fields as strings, matched by header name, and quarantine malformed records."""
    parsed_files = ParsedCsvFiles(dataset.csv_lines(spark, data_dir))
    parsed_files.malformed().write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/malformed"
    )
    return parsed_files.scan()


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and extra columns and its short, malformed and empty lines."""
    return ParsedCsvFiles(dataset.csv_lines(spark, data_dir)).file_shapes()


def inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file from all of its values."""
    return ParsedCsvFiles(dataset.csv_lines(spark, data_dir)).inferred_types()


def profile_unknown_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile of each file's columns: inferred types, missing values and cardinality."""
    lines_df = dataset.csv_lines(spark, data_dir)
    return profile_files(lines_df, resolve_output_dir(spark, output_dir)).columns


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast records to the target types. Failed casts become null and are counted per record."""
    records_df = ParsedCsvFiles(dataset.csv_lines(spark, data_dir)).well_formed()
    typed_df = cast_columns(
        records_df.withColumn("n_failed", count_unconvertible(records_df))
    )
    return typed_df.selectExpr("line_no", *LOADED_COLUMNS, "n_failed")


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that violate the target columns' domain constraints, by column and rule."""
    return count_domain_violations(
        ParsedCsvFiles(dataset.csv_lines(spark, data_dir)).well_formed()
    )
