"""Restore referential integrity, dropping only the orphan rows that the extract cannot repair."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model import (
    SALE_ITEM_PRODUCT_FK,
    SALE_ITEM_SALE_FK,
    SALE_CUSTOMER_FK,
    SALE_ITEMS,
    SALES,
    TABLES,
    ForeignKey,
    Table,
    Tables,
    get_foreign_keys,
)
from tillbook.operators.conform import get_valid_rows
from tillbook.operators.constraints import find_missing_parents
from tillbook.operators.frames import lookup, union_with_label
from tillbook.operators.normalize import get_latest_versions
from tillbook.operators.referential import amount_sql
from tillbook.scratch import materialize


@dataclass(frozen=True)
class RepairResult:
    """The repaired ``tables``, plus ``restored`` and quarantined (``set_aside``) rows by table name.

    Restored rows include their source ``first_line_no``. Quarantined rows list the foreign keys
    they violate in ``breaks``.
    """

    tables: Tables
    restored: Tables
    set_aside: Tables

    def actions(self) -> DataFrame:
        """Return an audit row for each restored or quarantined row: key, source line and amount."""

        def build_audit_rows(
            tables: Tables, action: str, line_no_sql: str
        ) -> DataFrame:
            columns = (f"'{action}' AS action", f"{line_no_sql} AS line_no")
            return union_with_label(
                {
                    t.name: tables[t.name].selectExpr(
                        f"{t.key} AS key_id", *columns, amount_sql(t)
                    )
                    for t in TABLES
                    if t.name in tables
                }
            )

        restored_df = build_audit_rows(self.restored, "restored", "first_line_no")
        return restored_df.union(
            build_audit_rows(self.set_aside, "set_aside", "bigint(NULL)")
        )


def plan_repair(tables: Tables, extract_df: DataFrame) -> RepairResult:
    """Backfill missing parents from their latest daily load, then quarantine remaining orphans.

    Sales are restored before customers, as a restored sale may reference a missing customer. Sales
    are removed before line items, as removing a sale orphans its line items.
    """
    tables = dict(tables)
    restored = {}
    quarantined = {}
    for foreign_key in (SALE_ITEM_SALE_FK, SALE_ITEM_PRODUCT_FK, SALE_CUSTOMER_FK):
        parent = foreign_key.parent
        source_df = lookup(
            extract_df,
            _materialize_missing_parents(tables, foreign_key),
            [parent.key],
            "left_semi",
        )
        restored_df = materialize(
            get_latest_versions(
                get_valid_rows(source_df), parent, load_order="sale_date"
            )
        )
        restored[parent.name] = restored_df
        tables[parent.name] = tables[parent.name].unionByName(
            restored_df.select(parent.columns)
        )
    for child in (SALES, SALE_ITEMS):
        orphans_df = quarantined[child.name] = materialize(_find_orphans(tables, child))
        tables[child.name] = tables[child.name].join(orphans_df, child.key, "left_anti")
    return RepairResult(tables, restored, quarantined)


def _materialize_missing_parents(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Materialize the missing parent keys so Spark knows their size and can broadcast them."""
    missing_keys_df = find_missing_parents(tables, foreign_key)
    return materialize(missing_keys_df.selectExpr(f"key_id AS {foreign_key.column}"))


def _find_orphans(tables: Tables, child: Table) -> DataFrame:
    df, violation_cols = tables[child.name], []
    for foreign_key in get_foreign_keys(child):
        violation_cols.append(f"no_{foreign_key.parent.name}")
        missing_keys_df = _materialize_missing_parents(tables, foreign_key).withColumn(
            violation_cols[-1], F.lit(foreign_key.name)
        )
        df = lookup(df, missing_keys_df, [foreign_key.column])
    violations = F.array_compact(F.array(*violation_cols)).alias("breaks")
    return df.filter(F.coalesce(*violation_cols).isNotNull()).select(
        *child.columns, violations
    )
