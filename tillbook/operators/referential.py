"""Referential actions: ON DELETE RESTRICT, ON DELETE CASCADE and ON UPDATE CASCADE."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model import (
    FOREIGN_KEYS,
    PARENT_TABLES,
    TABLES,
    ForeignKey,
    Table,
    Tables,
    get_foreign_keys,
)
from tillbook.operators.frames import lookup, explode_entries, union_with_label
from tillbook.operators.merge import get_latest_per_key

RESTRICT_FOREIGN_KEYS = tuple(fk for fk in FOREIGN_KEYS if fk.on_delete == "restrict")
_AMOUNT_COLUMNS = {"sales": "total_amount", "sale_items": "item_total"}


def amount_sql(table: Table) -> str:
    """Return SQL that selects the sale or line item total as ``amount`` (null for other tables)."""
    return f"{_AMOUNT_COLUMNS.get(table.name, 'NULL')} AS amount"


def validate_delete_keys(tables: Tables, requests: DataFrame) -> DataFrame:
    """Flag each request's distinct keys in delete-restricted tables as ``found`` and ``blocked``.

    A key is blocked if it exists and a child row still references it.
    """

    def validate_keys(foreign_key: ForeignKey) -> DataFrame:
        key = foreign_key.column
        referenced_keys = (
            tables[foreign_key.child.name].selectExpr(key, "true AS blocked").distinct()
        )
        existing_keys = (
            tables[foreign_key.parent.name]
            .selectExpr(key, "true AS found")
            .join(referenced_keys, key, "left")
        )
        requested_keys = (
            requests.select("request_id", key).dropna(subset=key).distinct()
        )
        return lookup(requested_keys, existing_keys, [key]).selectExpr(
            "request_id",
            f"{key} AS key_id",
            "found IS TRUE AS found",
            "blocked IS TRUE AS blocked",
        )

    return union_with_label(
        {fk.parent.name: validate_keys(fk) for fk in RESTRICT_FOREIGN_KEYS}
    )


def summarize_delete_requests(validated_keys: DataFrame) -> DataFrame:
    """Return each request's key counts and status. One blocked key rejects the whole request."""
    return (
        validated_keys.groupBy("request_id")
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if("found").alias("n_found"),
            F.count_if("blocked").alias("n_blocked"),
        )
        .selectExpr(
            "*",
            "IF(n_blocked > 0, 'refused', 'applied') AS status",
            "IF(n_blocked > 0, 0, n_found) AS n_deleted",
        )
    )


def delete_unblocked(tables: Tables, validated_keys: DataFrame) -> Tables:
    """Return the delete-restricted tables after applying the requests that have no blocked key."""
    rejected_requests = validated_keys.filter("blocked").select("request_id").distinct()
    keys_to_delete = lookup(
        validated_keys.filter("found AND NOT blocked"),
        rejected_requests,
        ["request_id"],
        "left_anti",
    )
    return {
        fk.parent.name: tables[fk.parent.name].join(
            keys_to_delete.filter(f"table_name = '{fk.parent.name}'")
            .selectExpr(f"key_id AS {fk.column}")
            .distinct(),
            fk.column,
            "left_anti",
        )
        for fk in RESTRICT_FOREIGN_KEYS
    }


def cascade_delete(tables: Tables, foreign_key: ForeignKey, keys: DataFrame) -> Tables:
    """Delete ``keys`` and their child rows. Return the child and parent tables, in that order.

    Only existing keys cascade: an orphan row is kept even if its missing parent is in ``keys``.
    """
    if foreign_key.on_delete != "cascade":
        raise ValueError(f"{foreign_key.name} restricts deletes")
    parent = foreign_key.parent
    child = foreign_key.child
    key = foreign_key.column
    requested_keys = keys.select(key).dropna().distinct()
    keys_to_delete = (
        tables[parent.name].select(key).join(requested_keys, key, "left_semi")
    )
    return {
        child.name: lookup(
            tables[child.name], keys_to_delete, [key], "left_anti"
        ).select(child.columns),
        parent.name: tables[parent.name].join(requested_keys, key, "left_anti"),
    }


def unpivot_key_changes(key_changes: DataFrame) -> DataFrame:
    """Unpivot to ``change_id``, ``table_name``, ``old_id`` and ``new_id``, dropping no-ops."""
    id_columns = {
        table.name: {"old_id": f"old_{table.key}", "new_id": f"new_{table.key}"}
        for table in PARENT_TABLES
    }
    return key_changes.select(
        "change_id", explode_entries(id_columns, "table_name")
    ).filter("old_id <> new_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each table and old id."""
    return get_latest_per_key(changes, ["table_name", "old_id"], ["change_id"])


def validate_key_changes(tables: Tables, changes: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each key change, or null if the change is valid.

    All changes are validated against the same snapshot of the tables, so they don't chain.
    """
    existing_keys = union_with_label(
        {
            table.name: tables[table.name].selectExpr(
                f"{table.key} AS id", "true AS stored"
            )
            for table in PARENT_TABLES
        }
    )
    old_key_cols = ["table_name", "old_id"]
    new_key_cols = ["table_name", "new_id"]
    latest_changes = get_latest_changes(changes)
    new_id_checks = (
        latest_changes.groupBy(new_key_cols)
        .agg(F.count("*").alias("n_claims"))
        .join(existing_keys.toDF(*new_key_cols, "taken"), new_key_cols, "left")
    )
    old_id_checks = latest_changes.join(
        existing_keys.toDF(*old_key_cols, "known"), old_key_cols, "left"
    )
    checks = lookup(old_id_checks, new_id_checks, new_key_cols).drop("old_id", "new_id")
    reason_sql = """CASE WHEN n_claims IS NULL THEN 'superseded'
                     WHEN known IS NULL THEN 'unknown_old_id'
                     WHEN taken THEN 'new_id_taken'
                     WHEN n_claims > 1 THEN 'new_id_contested' END"""
    return changes.join(checks, ["table_name", "change_id"], "left").selectExpr(
        *changes.columns, f"{reason_sql} AS reason"
    )


def apply_key_changes(tables: Tables, valid_changes: DataFrame) -> Tables:
    """Apply the changes to the primary keys and cascade them to all referencing foreign keys."""

    def remap_keys(table: Table) -> DataFrame:
        df = tables[table.name]
        parents = [fk.parent for fk in get_foreign_keys(table)]
        for key_table in [table, *parents] if table in PARENT_TABLES else parents:
            id_mapping = valid_changes.filter(
                f"table_name = '{key_table.name}'"
            ).selectExpr(f"old_id AS {key_table.key}", "new_id")
            df = (
                lookup(df, id_mapping, [key_table.key])
                .withColumn(key_table.key, F.coalesce("new_id", key_table.key))
                .drop("new_id")
            )
        return df.select(table.columns)

    return {table.name: remap_keys(table) for table in TABLES}


def build_key_lineage(tables: Tables, applied_changes: DataFrame) -> DataFrame:
    """Return the previous primary key, parent ids and amount of each row in the rekeyed tables."""

    def build_table_lineage(table: Table) -> DataFrame:
        select_exprs = [
            parent.key for parent in PARENT_TABLES if parent.key in table.columns
        ]
        select_exprs.append(amount_sql(table))
        if table not in PARENT_TABLES:
            return tables[table.name].selectExpr(
                f"{table.key} AS old_key", *select_exprs
            )
        reverse_mapping = applied_changes.filter(
            f"table_name = '{table.name}'"
        ).selectExpr(f"new_id AS {table.key}", "old_id")
        return (
            tables[table.name]
            .join(reverse_mapping, table.key, "left")
            .selectExpr(f"coalesce(old_id, {table.key}) AS old_key", *select_exprs)
        )

    return union_with_label(
        {table.name: build_table_lineage(table) for table in TABLES}
    ).select(
        "table_name", "old_key", *(parent.key for parent in PARENT_TABLES), "amount"
    )


def sample_sales(tables: Tables, fraction: float, seed: int = 0) -> Tables:
    """Sample sales with all their line items and the customers and products they reference.

    Sampling hashes the sale id, so the result doesn't depend on row order or file layout.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64("sale_id", F.lit(seed)), 11) / 2**53
    )
    sales = tables["sales"].filter(normalized_hash < fraction)
    sale_items = lookup(
        tables["sale_items"].filter(normalized_hash < fraction),
        sales.select("sale_id"),
        ["sale_id"],
        "semi",
    )
    customer_ids = sales.select("customer_id").distinct()
    product_ids = sale_items.select("product_id").distinct()
    return {
        "customers": tables["customers"].join(customer_ids, "customer_id", "semi"),
        "products": tables["products"].join(product_ids, "product_id", "semi"),
        "sales": sales,
        "sale_items": sale_items,
    }
