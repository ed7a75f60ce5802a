"""Row validation. A fault is a value in an extract row that violates the target table schema.

Faults are formatted as ``column:rule``, where the rule is ``missing`` (no value in a required
column), ``too_long``, ``unreadable`` (not parsable as a date or number) or ``overflow``. A row is
invalid if it has at least one fault.

These functions operate on raw rows, whose date and numeric columns may be strings or already typed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import is_missing_sql, parse_sql, is_parsable_sql
from tillbook.model import DATE, FIELDS, LOADED_COLUMNS, TEXT, Field


def get_unparsed_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the date and numeric ``columns`` that are still strings in ``df``."""
    return [
        name
        for name, data_type in df.dtypes
        if name in columns and data_type == "string" and FIELDS[name].data_type != TEXT
    ]


def has_fault(df: DataFrame, columns: Sequence[str] = LOADED_COLUMNS) -> Column:
    """Check whether a row fails validation in any of the columns. The result is never null."""
    unparsed_cols = get_unparsed_columns(df, columns)
    conditions = [
        _violates_rule_sql(FIELDS[name], name in unparsed_cols) for name in columns
    ]
    if all(FIELDS[name].data_type == DATE for name in unparsed_cols):
        return F.expr(f"({' OR '.join(conditions)}) IS TRUE")
    # When numeric columns also need parsing, whole-stage codegen would produce a method too large
    # for the JVM to compile. A higher-order function makes Spark generate many small ones instead.
    return F.expr(f"exists(array({', '.join(conditions)}), refused -> refused IS TRUE)")


def list_faults(df: DataFrame, columns: Sequence[str] = LOADED_COLUMNS) -> Column:
    """Return a sorted array of a row's faults. Filter with the cheaper ``has_fault`` first."""
    unparsed_cols = get_unparsed_columns(df, columns)
    fault_exprs = [
        f"IF({_violates_rule_sql(FIELDS[name], name in unparsed_cols)},"
        f" '{name}:' || {_violated_rule_sql(FIELDS[name], name in unparsed_cols)}, NULL)"
        for name in sorted(columns)
    ]
    return F.expr(f"array_compact(array({', '.join(fault_exprs)}))")


def count_unconvertible(
    df: DataFrame, columns: Sequence[str] = LOADED_COLUMNS
) -> Column:
    """Count the values in a row that cannot be parsed or overflow their type."""
    conditions = [
        _is_unconvertible_sql(FIELDS[name])
        for name in get_unparsed_columns(df, columns)
    ]
    return F.expr(
        f"size(filter(array({', '.join(conditions) or 'false'}), failed -> failed))"
    )


def _is_unconvertible_sql(field: Field) -> str:
    return f"({parse_sql(field.name, field.data_type)} IS NULL AND NOT {is_missing_sql(field.name)})"


def _violates_rule_sql(field: Field, needs_parsing: bool) -> str:
    """Return SQL that checks whether the field's value violates a validation rule."""
    if field.max_length:
        return f"length({field.name}) > {field.max_length}"
    if field.required:
        return f"{parse_sql(field.name, field.data_type) if needs_parsing else field.name} IS NULL"
    return _is_unconvertible_sql(field) if needs_parsing else "false"


def _violated_rule_sql(field: Field, needs_parsing: bool) -> str:
    """Return SQL for the name of the rule that an invalid value violates."""
    if field.max_length:
        return "'too_long'"
    if not needs_parsing:
        return "'missing'"
    is_number = (
        "false"
        if field.data_type == DATE
        else is_parsable_sql(field.name, field.data_type)
    )
    return (
        f"CASE WHEN {is_missing_sql(field.name)} THEN 'missing'"
        f" WHEN {is_number} THEN 'overflow' ELSE 'unreadable' END"
    )
