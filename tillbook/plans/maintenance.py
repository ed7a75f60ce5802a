"""Maintenance jobs that enforce referential integrity: deletes, key changes and orphan repair.

Each job writes all its tables before publishing any, so later loads and queries see the change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model import SALE_ITEM_SALE_FK
from tillbook.operators import referential
from tillbook.operators.orphans import RepairResult, plan_repair
from tillbook.scratch import materialize
from tillbook.sources.warehouse import Warehouse


def delete_sales(warehouse: Warehouse, requests: DataFrame) -> dict[str, int]:
    """Delete the requested sales and their line items. Return the deleted row count per table."""
    before = warehouse.read()
    updated_tables = referential.cascade_delete(before, SALE_ITEM_SALE_FK, requests)
    warehouse.replace(updated_tables)
    after = warehouse.read()
    return {
        f"deleted_{name}": before[name].count() - after[name].count()
        for name in updated_tables
    }


def delete_unused(
    warehouse: Warehouse, requests: DataFrame, rejected_path: str
) -> DataFrame:
    """Delete the requested customers and products, rejecting any request with a referenced key.

    Writes the blocking keys of each rejected request and returns the status of every request.
    """
    tables = warehouse.read()
    validated_keys = materialize(referential.validate_delete_keys(tables, requests))
    blocked_keys = validated_keys.filter("blocked").drop("found", "blocked")
    blocked_keys.withColumn("reason", F.lit("still_referenced")).write.parquet(
        rejected_path
    )
    warehouse.replace(referential.delete_unblocked(tables, validated_keys))
    return referential.summarize_delete_requests(validated_keys)


def renumber(
    warehouse: Warehouse, key_changes: DataFrame, rejected_path: str
) -> DataFrame:
    """Update primary keys and their references. Write the rejected changes and return the rest."""
    tables = warehouse.read()
    changes = referential.unpivot_key_changes(key_changes)
    validated_changes = materialize(referential.validate_key_changes(tables, changes))
    validated_changes.filter("reason IS NOT NULL").write.parquet(rejected_path)
    accepted_changes = validated_changes.filter("reason IS NULL")
    warehouse.replace(referential.apply_key_changes(tables, accepted_changes))
    return accepted_changes


def repair_references(
    warehouse: Warehouse, extract: DataFrame, quarantine_dir: str
) -> RepairResult:
    """Restore missing parent rows from the extract and quarantine the remaining orphans."""
    repair = plan_repair(warehouse.read(), extract)
    for name, orphans in repair.set_aside.items():
        orphans.write.parquet(f"{quarantine_dir}/{name}")
    warehouse.replace_checked(repair.tables)
    return repair
