"""Constraint checks as queries. Parquet does not enforce constraints, so jobs validate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.faults import has_fault, list_faults
from tillbook.model import (
    FOREIGN_KEYS,
    SALE_CUSTOMER_FK,
    TABLES,
    ForeignKey,
    Table,
    Tables,
    get_foreign_keys,
)
from tillbook.operators.conform import replace_markers_with_null, with_sale_day
from tillbook.operators.frames import aggregate_to_rows, union_all, union_with_label


class ConstraintError(ValueError):
    """Raised when tables violate a primary key, required column or foreign key constraint."""


def count_table_rows(tables: Tables) -> DataFrame:
    """Return the row count ``n`` for each ``table_name``."""
    return union_with_label(
        {name: df.selectExpr("count(*) AS n") for name, df in tables.items()}
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate values of ``key`` as ``key_id``, with their row count ``n``."""
    return (
        df.groupBy(F.col(key).alias("key_id"))
        .agg(F.count("*").alias("n"))
        .filter("n > 1 OR key_id IS NULL")
    )


def find_missing_parents(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Return foreign key values missing from the parent table, with their child row counts.

    Child rows are aggregated before the join, so a hot key does not skew it.
    """
    parent_keys_df = tables[foreign_key.parent.name].selectExpr(
        f"{foreign_key.column} AS key_id"
    )
    return (
        tables[foreign_key.child.name]
        .groupBy(F.col(foreign_key.column).alias("key_id"))
        .agg(
            F.count("*").alias("n"),
            F.min(foreign_key.child.key).alias("first_child_id"),
        )
        .filter("key_id IS NOT NULL")
        .join(parent_keys_df, "key_id", "left_anti")
    )


def count_orphans(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Return a single row with the count ``n`` of child rows that have no parent."""
    return find_missing_parents(tables, foreign_key).selectExpr(
        "coalesce(sum(n), 0) AS n"
    )


def compute_load_checks(tables: Tables) -> DataFrame:
    """Return each table's row count and the orphaned sales count as ``check_name`` and ``n``."""
    orphans_df = union_with_label(
        {"orphaned_sales": count_orphans(tables, SALE_CUSTOMER_FK)}
    )
    return count_table_rows(tables).unionByName(orphans_df).toDF("check_name", "n")


def count_constraint_violations(tables: Tables) -> DataFrame:
    """Return the number of violating rows ``n`` for each declared constraint (``check_name``).

    Each table is scanned once, and all checks share one shuffle: primary key and foreign key
    occurrences of an id are counted in the same group.
    """
    pk_table_by_check = {_primary_key_check_name(table): table for table in TABLES}
    pk_table_by_check |= {_foreign_key_check_name(fk): fk.parent for fk in FOREIGN_KEYS}
    required_checks = [
        name for table in TABLES for name in _required_column_checks(table)
    ]
    check_ids = {
        name: check_id
        for check_id, name in enumerate([*pk_table_by_check, *required_checks])
    }

    def unpivot_checks(table: Table) -> DataFrame:
        checks = [(_primary_key_check_name(table), table.key, "true")]
        checks += [
            (_foreign_key_check_name(fk), fk.column, f"{fk.column} IS NOT NULL")
            for fk in get_foreign_keys(table)
        ]
        checks += [
            (name, "0L", f"{column} IS NULL")
            for name, column in _required_column_checks(table).items()
        ]
        stack_args = ", ".join(
            f"{check_ids[_primary_key_check_name(pk_table_by_check[name]) if name in pk_table_by_check else name]}, {value},"
            f" {check_ids[name]}, {condition}"
            for name, value, condition in checks
        )
        stack_sql = (
            f"stack({len(checks)}, {stack_args}) AS (subject, id, check_no, applies)"
        )
        return tables[table.name].selectExpr(stack_sql).filter("applies")

    fk_check_ids = [check_ids[_foreign_key_check_name(fk)] for fk in FOREIGN_KEYS]
    id_counts_df = (
        union_all(map(unpivot_checks, TABLES))
        .groupBy("subject", "id")
        .agg(
            F.expr("count_if(check_no = subject) AS n_own"),
            *(
                F.expr(f"count_if(check_no = {check_id}) AS n_{check_id}")
                for check_id in fk_check_ids
            ),
        )
    )

    def build_violation_sql(name: str, check_id: int) -> str:
        if check_id in fk_check_ids:
            return f"IF(n_own = 0, n_{check_id}, 0)"
        is_violation = (
            "true" if name in required_checks else "(n_own > 1 OR id IS NULL)"
        )
        return f"IF(subject = {check_id} AND {is_violation}, n_own, 0)"

    count_exprs = {
        name: {"n": f"coalesce(sum({build_violation_sql(name, i)}), 0)"}
        for name, i in check_ids.items()
    }
    return aggregate_to_rows(id_counts_df, count_exprs, label="check_name")


def _primary_key_check_name(table: Table) -> str:
    return f"primary key {table.name}.{table.key}"


def _foreign_key_check_name(foreign_key: ForeignKey) -> str:
    return f"foreign key {foreign_key.name}"


def _required_column_checks(table: Table) -> dict[str, str]:
    return {
        f"required {table.name}.{f.name}": f.name for f in table.fields if f.required
    }


def validate_constraints(tables: Tables) -> None:
    """Raise ``ConstraintError`` if any declared constraint is violated."""
    violations = count_constraint_violations(tables).filter("n > 0").collect()
    if violations:
        raise ConstraintError(
            "; ".join(f"{row.check_name}: {row.n} rows" for row in violations)
        )


def count_missing_required(extract_df: DataFrame) -> DataFrame:
    """For each required non-key column, count the rows missing it and the sale days they block."""
    count_exprs = {
        f"{table.name}.{field.name}": {"n": f"count_if({field.name} IS NULL)"}
        | {"n_days": f"size(collect_set(IF({field.name} IS NULL, sale_day, NULL)))"}
        for table in TABLES
        for field in table.fields[1:]
        if field.required
    }
    return aggregate_to_rows(
        replace_markers_with_null(with_sale_day(extract_df)), count_exprs, label="name"
    ).selectExpr(
        "substring_index(name, '.', 1) AS table_name",
        "substring_index(name, '.', -1) AS column_name",
        "n",
        "bigint(n_days) AS n_days",
    )


def count_domain_violations(records_df: DataFrame) -> DataFrame:
    """Count length, parse and overflow violations per column, with the first line of each."""
    faults = F.when(has_fault(records_df), list_faults(records_df))
    return (
        records_df.select("file_name", "line_no", F.explode(faults).alias("fault"))
        .filter("NOT endswith(fault, ':missing')")
        .groupBy(
            F.substring_index("fault", ":", 1).alias("column_name"),
            F.substring_index("fault", ":", -1).alias("rule_name"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("file_name").alias("n_files"),
            F.min("line_no").alias("first_line_no"),
        )
    )
