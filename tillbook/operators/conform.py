"""Clean extract rows: normalize missing values, cast types, and split valid from invalid rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.faults import has_fault, list_faults, get_unparsed_columns
from tillbook.functions.values import (
    is_missing_sql,
    parse_day,
    parse_sql,
    quoted,
    null_if_missing_sql,
)
from tillbook.model import DATE, FIELDS, LOADED_COLUMNS, SOURCE_COLUMNS


def replace_markers_with_null(
    df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Replace missing-value markers in string columns and NaN in float columns with null."""
    expressions = {}
    for name, data_type in df.dtypes:
        if name in columns and data_type == "string":
            expressions[name] = null_if_missing_sql(name)
        elif name in columns and data_type in ("float", "double"):
            expressions[name] = f"nanvl({quoted(name)}, NULL)"
    return _replace_columns(df, expressions)


def cast_columns(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Cast columns to their declared types. Missing-value markers and failed casts become null."""
    cast_expressions = {
        name: parse_sql(name, FIELDS[name].data_type)
        for name in get_unparsed_columns(df, columns)
    }
    return replace_markers_with_null(_replace_columns(df, cast_expressions))


def cast_and_flag_invalid(
    df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Like ``cast_columns``, but add ``is_bad`` first, since casting can null out invalid values."""
    return cast_columns(df.withColumn("is_bad", has_fault(df)), columns)


def get_valid_rows(df: DataFrame, columns: Sequence[str] = LOADED_COLUMNS) -> DataFrame:
    """Return the rows that pass validation on ``columns``, cast to their declared types."""
    return cast_columns(df.filter(~has_fault(df, columns)))


def get_invalid_rows(
    df: DataFrame, columns: Sequence[str] = LOADED_COLUMNS
) -> DataFrame:
    """Return the rows that fail validation on ``columns``, uncast, with a ``faults`` array."""
    return df.filter(has_fault(df, columns)).withColumn(
        "faults", list_faults(df, columns)
    )


def with_sale_day(df: DataFrame) -> DataFrame:
    """Add ``sale_day``, the date parsed from ``sale_date``, or null if missing or unparseable."""
    return df.withColumn("sale_day", parse_day("sale_date"))


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Add ``sale_day`` and drop the rows where it is null."""
    return with_sale_day(df).filter("sale_day IS NOT NULL")


def filter_by_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the rows sold on any of ``days``, unchanged, ignoring the time of day.

    ISO date strings sort chronologically, so a range predicate on the raw string is pushed down to
    the scan, which can then skip other days. '~' sorts after any character that can follow a date.
    """
    if not days:
        return df.limit(0)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return df.filter(f"sale_date BETWEEN '{min(days)}' AND '{max(days)}~'").filter(
        f"{parse_sql('sale_date', DATE)} IN ({date_literals})"
    )


def has_unparseable_date() -> Column:
    """Return whether ``sale_date`` is neither a valid date nor a missing-value marker."""
    return F.expr(
        f"{parse_sql('sale_date', DATE)} IS NULL AND NOT {is_missing_sql('sale_date')}"
    )


def _replace_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace the given columns with SQL expressions.

    Other columns are not aliased, since each alias would double the optimizer's constraints on
    that column.
    """
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )
