"""Test warehouse loads: row quarantine, overwrite protection and constraint enforcement."""

import pytest
from tests.rows import (
    make_extract_df,
    make_df,
    line,
    collect_sorted,
    make_tables,
)
from tillbook.operators.constraints import ConstraintError
from tillbook.plans.first_load import run_initial_load
from tillbook.sources.dataset import LOAD_RUNS_SCHEMA
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


def make_run_log(spark, base_dir, *runs: tuple) -> KeyedTable:
    initial_df = make_df(spark, runs, LOAD_RUNS_SCHEMA)
    return KeyedTable(
        spark, str(base_dir / "runs"), initial_df.schema, ["run_id"], start=initial_df
    )


def test_initial_load_quarantines_invalid_rows_and_writes_constraint_metadata(
    spark, warehouse, tmp_path
):
    extract_df = make_extract_df(spark, line(), line(item_id=2, customer_id=None))
    run_initial_load(extract_df, warehouse, str(tmp_path / "rejected"))
    assert collect_sorted(warehouse.read()["sale_items"], "item_id") == [(1,)]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert collect_sorted(rejected_df, "item_id", "faults") == [
        (2, ["customer_id:missing"])
    ]
    written_schema = spark.read.parquet(
        *warehouse.tables["sales"].revisions.current()
    ).schema
    assert written_schema["sale_id"].metadata["primary_key"]
    assert written_schema["customer_id"].metadata["parent_table"] == "customers"


def test_initial_load_requires_empty_target_tables(spark, warehouse, tmp_path):
    warehouse.create()
    run_initial_load(
        make_extract_df(spark, line()), warehouse, str(tmp_path / "rejected")
    )
    with pytest.raises(ValueError, match="hold rows"):
        run_initial_load(
            make_extract_df(spark, line(item_id=2)), warehouse, str(tmp_path / "again")
        )
    assert collect_sorted(warehouse.read()["sale_items"], "item_id") == [(1,)]


def test_tables_with_constraint_violations_are_not_published(spark, warehouse):
    invalid_tables = make_tables(spark, customers=[(1,), (1,)], sales=[(1, None, 7)])
    with pytest.raises(ConstraintError) as exc_info:
        warehouse.replace_checked(invalid_tables)
    assert sorted(str(exc_info.value).split("; ")) == [
        "foreign key sales.customer_id: 1 rows",
        "primary key customers.customer_id: 2 rows",
        "required sales.sale_date: 1 rows",
    ]
    assert not warehouse.exists()
