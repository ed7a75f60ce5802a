"""Keyed merge operations: deduplication, upserts and change detection.

An upsert inserts new keys and fully overwrites matched rows, even with nulls. It never deletes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model import TABLES, Table, Tables
from tillbook.operators.frames import explode_entries, union_with_label


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to ``order_by``.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))"
    )
    return df.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` after upserting ``updates_df``, which must have one row per key.

    Only the key columns of the updates are joined. When Spark finds them small enough to broadcast,
    the target table is not shuffled at all.
    """
    unmatched_df = target_df.join(updates_df.select(*keys), list(keys), "left_anti")
    return unmatched_df.unionByName(updates_df).selectExpr(*target_df.columns)


def upsert_actions(
    target_df: DataFrame, updates_df: DataFrame, table: Table
) -> DataFrame:
    """Return the upsert ``action`` for each incoming key: inserted, changed or unchanged."""
    return join_snapshots(target_df, updates_df, table, "right").selectExpr(
        table.key,
        """CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> new THEN 'unchanged'
                ELSE 'changed' END AS action""",
    )


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, table: Table, how: str
) -> DataFrame:
    """Join two snapshots of a table on its key, with attributes in structs ``old`` and ``new``."""
    attributes_sql = f"struct({', '.join(table.attributes)})"
    return old_df.selectExpr(table.key, f"{attributes_sql} AS old").join(
        new_df.selectExpr(table.key, f"{attributes_sql} AS new"), table.key, how
    )


def compare_snapshots(before: Tables, after: Tables) -> DataFrame:
    """Count each table's rows (``n_before``, ``n_after``) and differing keys (``n_changed``)."""

    def count_changes(table: Table) -> DataFrame:
        return join_snapshots(
            before[table.name], after[table.name], table, "full"
        ).selectExpr(
            "count(old) AS n_before",
            "count(new) AS n_after",
            "count_if(NOT old <=> new) AS n_changed",
        )

    return union_with_label({table.name: count_changes(table) for table in TABLES})


def find_changed_keys(before: Tables, after: Tables) -> DataFrame:
    """Return every key that was inserted, changed or deleted between two snapshots."""
    return union_with_label(
        {
            table.name: join_snapshots(
                before[table.name], after[table.name], table, "full"
            )
            .filter("NOT old <=> new")
            .selectExpr(
                f"{table.key} AS key_id",
                """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                        ELSE 'changed' END AS action""",
            )
            for table in TABLES
        }
    )


def find_overwritten_values(targets: Tables, updates: Tables) -> DataFrame:
    """Return every target value the updates would change, with old and new values as strings."""

    def unpivot_changed_rows(table: Table) -> DataFrame:
        value_exprs = {
            name: {
                "old_value": f"string(old.{name})",
                "new_value": f"string(new.{name})",
            }
            for name in table.attributes
        }
        return (
            join_snapshots(targets[table.name], updates[table.name], table, "inner")
            .filter("NOT old <=> new")
            .select(F.col(table.key).alias("key_id"), explode_entries(value_exprs))
        )

    change_type_sql = """CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
                   ELSE 'replaced' END"""
    return (
        union_with_label({table.name: unpivot_changed_rows(table) for table in TABLES})
        .filter("NOT old_value <=> new_value")
        .withColumn("kind", F.expr(change_type_sql))
    )
