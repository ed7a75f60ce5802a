"""Jobs that check table constraints and modify tables while preserving referential integrity."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import as_day
from tillbook.model import FOREIGN_KEYS, PARENT_TABLES, SALE_CUSTOMER_FK, TABLES
from tillbook.operators import constraints, reconcile, referential
from tillbook.operators.conform import get_valid_rows, cast_columns
from tillbook.operators.frames import union_with_label
from tillbook.operators.graph import resolve_chains
from tillbook.operators.normalize import get_record_versions
from tillbook.plans import maintenance
from tillbook.plans.daily_load import load_day
from tillbook.queries.common import (
    DEFAULT_DAY,
    resolve_output_dir,
    report,
    create_seeded_warehouse,
)
from tillbook.scratch import write_and_read
from tillbook.sources import dataset
from tillbook.sources.extract import Extract


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return constraints.count_table_rows(dataset.read_stored_tables(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored sales that reference a missing customer."""
    tables = dataset.read_stored_tables(spark, data_dir)
    return constraints.count_orphans(tables, SALE_CUSTOMER_FK).toDF("orphaned_sales")


def verify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load sanity checks: row counts per table and the number of orphaned sales."""
    return constraints.compute_load_checks(dataset.read_stored_tables(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate each primary key, NOT NULL and foreign key constraint."""
    return constraints.count_constraint_violations(
        dataset.read_stored_tables(spark, data_dir)
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys that would fail a plain insert of the extract."""
    typed_df = cast_columns(dataset.extract(spark, data_dir))
    return union_with_label(
        {
            table.name: constraints.find_key_violations(
                (
                    get_record_versions(typed_df, table)
                    if table in PARENT_TABLES
                    else typed_df
                ),
                table.key,
            )
            for table in TABLES
        }
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extract rows missing each required column, and the daily loads they would fail."""
    return constraints.count_missing_required(dataset.extract(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing parent keys referenced by stored rows, across all three foreign keys."""
    tables = dataset.read_stored_tables(spark, data_dir)
    missing_parents = {
        fk.name: constraints.find_missing_parents(tables, fk) for fk in FOREIGN_KEYS
    }
    return union_with_label(missing_parents, "edge")


def delete_restrict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested customers and products with ON DELETE RESTRICT semantics.

    A request is rejected in full if any of its keys is still referenced. Writes the updated tables
    and the blocking keys, and returns each request's outcome.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    warehouse = create_seeded_warehouse(spark, data_dir, job_dir)
    requests_df = dataset.delete_requests(spark, data_dir)
    return maintenance.delete_unused(warehouse, requests_df, f"{job_dir}/blocking_keys")


def delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested sales and their line items, report counts and return remaining rows."""
    job_dir = resolve_output_dir(spark, output_dir)
    warehouse = create_seeded_warehouse(spark, data_dir, job_dir)
    requests_df = dataset.delete_requests(spark, data_dir)
    report(spark, job_dir, maintenance.delete_sales(warehouse, requests_df))
    updated_tables = warehouse.read()
    sales_df = updated_tables["sales"].selectExpr(
        "sale_id AS key_id", "sale_id", "total_amount AS amount"
    )
    items_df = updated_tables["sale_items"].selectExpr(
        "item_id AS key_id", "sale_id", "item_total AS amount"
    )
    return union_with_label({"sales": sales_df, "sale_items": items_df})


def update_key_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update customer, product and sale primary keys, cascading to the rows that reference them.

    Writes the tables and the rejected changes, and returns every row's old key and new IDs.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    warehouse = create_seeded_warehouse(spark, data_dir, job_dir)
    changes_df = dataset.key_changes(spark, data_dir)
    applied_changes = maintenance.renumber(
        warehouse, changes_df, f"{job_dir}/refused_changes"
    )
    return referential.build_key_lineage(warehouse.read(), applied_changes).drop(
        "amount"
    )


def maintain_loaded_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """Load one day, delete sales, delete customers and products, then apply key changes.

    Each step is validated against the table state left by the previous step. Returns every
    remaining row's old key, IDs and amount.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    warehouse = create_seeded_warehouse(spark, data_dir, job_dir)
    requests_df = dataset.delete_requests(spark, data_dir)
    changes_df = dataset.key_changes(spark, data_dir)
    load_day(Extract.from_dataset(spark, data_dir), as_day(day), warehouse)
    report(spark, job_dir, maintenance.delete_sales(warehouse, requests_df))
    maintenance.delete_unused(warehouse, requests_df, f"{job_dir}/blocking_keys")
    applied_changes = maintenance.renumber(
        warehouse, changes_df, f"{job_dir}/refused_changes"
    )
    return referential.build_key_lineage(warehouse.read(), applied_changes)


def repair_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore missing parents from the extract, quarantine remaining orphans, and list both."""
    job_dir = resolve_output_dir(spark, output_dir)
    warehouse = create_seeded_warehouse(spark, data_dir, job_dir)
    extract_df = dataset.extract(spark, data_dir)
    return maintenance.repair_references(
        warehouse, extract_df, f"{job_dir}/set_aside"
    ).actions()


def resolve_key_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained key changes to each old key's final ID, and detect cycles."""
    changes_df = referential.unpivot_key_changes(dataset.key_changes(spark, data_dir))
    return resolve_chains(
        referential.get_latest_changes(changes_df), scope=["table_name"]
    )


def sample_whole_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write a deterministic, referentially intact sample of complete sales and return its keys."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    warehouse.replace(referential.sample_sales(warehouse.read(), fraction))
    sampled_tables = warehouse.read()
    return union_with_label(
        {
            table.name: sampled_tables[table.name].selectExpr(f"{table.key} AS key_id")
            for table in TABLES
        }
    )


def repair_sale_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return stored sales whose total doesn't match their line items, and write corrected totals."""
    job_dir = resolve_output_dir(spark, output_dir)
    warehouse = create_seeded_warehouse(spark, data_dir, job_dir)
    tables = warehouse.read()
    totals_df = reconcile.with_line_totals(tables["sales"], tables["sale_items"])
    mismatched_df = write_and_read(
        reconcile.wrong_totals(totals_df), f"{job_dir}/wrong_totals"
    )
    warehouse.replace(
        {"sales": reconcile.repair_totals(tables["sales"], mismatched_df)}
    )
    return mismatched_df


def reconcile_lines_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items that were never loaded, are stale, or were deleted only at the source."""
    tables = dataset.read_stored_tables(spark, data_dir)
    source_df = cast_columns(dataset.extract(spark, data_dir))
    return reconcile.reconcile_lines(source_df, tables["sales"], tables["sale_items"])


def lossless_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values lost per column by normalizing the extract into four tables and rejoining."""
    return reconcile.count_lost_values(get_valid_rows(dataset.extract(spark, data_dir)))
