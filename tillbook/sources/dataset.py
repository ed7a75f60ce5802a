"""Readers for a dataset directory, which stores each of the shop's tables as ``<name>.parquet``.

Schemas are explicit, so opening a table reads no data. A warehouse directory is also a valid
dataset directory: its four loaded tables are then used in place of the ``stored_*`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tillbook.model import (
    DATE_COLUMNS,
    ID_TYPE,
    TABLES,
    Table,
    Tables,
    build_source_fields,
    build_table_schema,
)
from tillbook.sources.warehouse import open_model_table

# Numeric columns are typed, while dates remain raw strings. line_no defines the row order.
EXTRACT_SCHEMA = StructType(
    [
        StructField("line_no", ID_TYPE),
        StructField("arrived_at", TimestampNTZType()),
        *build_source_fields(as_text=DATE_COLUMNS),
    ]
)
CSV_LINES_SCHEMA = "line_no bigint, file_name string, line_text string"
DELETE_REQUESTS_SCHEMA = (
    "request_id bigint, customer_id bigint, product_id bigint, sale_id bigint"
)
KEY_CHANGES_SCHEMA = (
    "change_id bigint, old_customer_id bigint, new_customer_id bigint,"
    " old_product_id bigint, new_product_id bigint, old_sale_id bigint, new_sale_id bigint"
)
LOAD_RUNS_SCHEMA = (
    "run_id bigint, load_day date, started_at timestamp_ntz, attempt int,"
    " run_kind string, status string"
)


def get_extract_path(data_dir: str) -> str:
    """Return the path of the flat extract within a dataset directory."""
    return f"{data_dir}/sales_extract.parquet"


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat extract, which has one row per sale line item."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(get_extract_path(data_dir))


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unparsed lines of the incoming CSV files."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(f"{data_dir}/csv_lines.parquet")


def stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one of the four normalized tables, as written by previous loads."""
    if (warehouse_table := open_model_table(spark, data_dir, table)).exists():
        return warehouse_table.read()
    return spark.read.schema(build_table_schema(table)).parquet(
        f"{data_dir}/stored_{table.name}.parquet"
    )


def read_stored_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read all four normalized tables, keyed by table name."""
    return {table.name: stored(spark, data_dir, table) for table in TABLES}


def delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keys requested for deletion. A request may span multiple rows."""
    return spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/delete_requests.parquet"
    )


def key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requested primary key changes. A higher change_id is more recent."""
    return spark.read.schema(KEY_CHANGES_SCHEMA).parquet(
        f"{data_dir}/key_changes.parquet"
    )


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run log of daily loads, which has one row per attempt."""
    return spark.read.schema(LOAD_RUNS_SCHEMA).parquet(f"{data_dir}/load_runs.parquet")
