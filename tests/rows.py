"""Helpers for building small test datasets. All names and addresses are fictional."""

import csv
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.model import (
    FIELDS,
    MONEY_TYPE,
    SOURCE_COLUMNS,
    TABLES,
    Tables,
    build_table_schema,
)
from tillbook.sources.dataset import EXTRACT_SCHEMA
from tillbook.sources.warehouse import Warehouse

DAY = date(2025, 6, 16)
NEXT_DAY = date(2025, 6, 17)

_DEFAULT_LINE = {
    "item_id": 1,
    "sale_id": 1,
    "sale_date": str(DAY),
    "customer_id": 1,
    "product_id": 1,
    "quantity": 1,
    "unit_price": 10,
    "item_total": 10,
}


class FailingWarehouse(Warehouse):
    """A warehouse that injects one publish failure per table name in ``failures``, in order."""

    def __init__(self, *args, failures: Sequence[str], **kwargs):
        super().__init__(*args, **kwargs)
        self.failures = list(failures)

    def publish(self, name, draft):
        if self.failures[:1] == [name]:
            raise OSError(f"lost power at {self.failures.pop(0)}")
        super().publish(name, draft)


def line(**values) -> dict:
    """Return a valid extract row with the given values overriding the defaults."""
    return _DEFAULT_LINE | values


def make_arrow_table(rows: Sequence[dict | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table. Money values may be numbers or strings; omitted values become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        [_convert_money_to_decimal(row) for row in records], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def in_order(lines: Sequence[dict]) -> list[dict]:
    """Add a sequential ``line_no`` and a default ``arrived_at`` to rows that lack them."""
    return [
        {"line_no": line_no, "arrived_at": datetime(2025, 6, 16, 12)} | row
        for line_no, row in enumerate(lines, start=1)
    ]


def make_extract_df(spark: SparkSession, *lines: dict) -> DataFrame:
    return make_df(spark, in_order(lines), EXTRACT_SCHEMA)


def make_tables(spark: SparkSession, **rows_by_table: Sequence[dict | tuple]) -> Tables:
    return {
        table.name: make_df(
            spark, rows_by_table.get(table.name, []), build_table_schema(table)
        )
        for table in TABLES
    }


def write_lines_csv(
    path: Path, lines: Sequence[dict], header: Sequence[str] = SOURCE_COLUMNS
) -> str:
    """Write the lines to a single CSV file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, header, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(lines)
    return str(path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def contents(tables: Tables) -> dict[str, list[tuple]]:
    return {name: collect_sorted(df) for name, df in tables.items()}


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _convert_money_to_decimal(row: dict) -> dict:
    money_columns = [
        name for name in row if name in FIELDS and FIELDS[name].data_type == MONEY_TYPE
    ]
    return row | {
        name: Decimal(str(row[name])) for name in money_columns if row[name] is not None
    }
