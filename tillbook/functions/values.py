"""Parsing of raw extract strings: missing-value markers, dates, numbers and percentages.

Unparsable input yields null instead of raising, regardless of ANSI mode. The expressions are built
as SQL strings because they are applied to dozens of columns at once, and one JVM call per column
builds a plan much faster than one call per operator.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType

# Null placeholders that spreadsheets and DataFrame libraries write to CSV files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts are more lenient than the extract format ('2025' as a date, '1e3' as a number), so
# a string must match one of these patterns before it is cast.
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++) *+\z"
WHOLE_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+0*+|\.0++) *+\z"

# Types that can be inferred from a string, ordered from narrowest to widest.
TEXT_TYPES = ("empty", "integer", "float", "text")

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_missing_sql(name: str) -> str:
    """Return SQL that checks whether the string is null or a missing-value marker."""
    return f"({quoted(name)} IS NULL OR {quoted(name)} IN ({_MISSING_MARKERS_SQL}))"


def is_parsable_sql(name: str, data_type: DataType) -> str:
    """Return SQL that checks whether the string matches the format for ``data_type``."""
    if isinstance(data_type, DateType):
        pattern = DATE_PATTERN
    else:
        pattern = (
            WHOLE_NUMBER_PATTERN
            if isinstance(data_type, IntegralType)
            else NUMBER_PATTERN
        )
    return f"{quoted(name)} RLIKE r'{pattern}'"


def parse_sql(name: str, data_type: DataType) -> str:
    """Return SQL that parses the string as ``data_type``; null if malformed or out of range.

    Dates drop their time component. Integers may have a zero fractional part. Decimals are rounded
    to their scale, with ties rounded away from zero.
    """
    value = quoted(name)
    if isinstance(data_type, IntegralType):
        value = f"try_cast({value} AS DECIMAL(19, 0))"
    cast_sql = f"try_cast({value} AS {data_type.simpleString()})"
    return f"IF({is_parsable_sql(name, data_type)}, {cast_sql}, NULL)"


def null_if_missing_sql(name: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    return f"IF({quoted(name)} IN ({_MISSING_MARKERS_SQL}), NULL, {quoted(name)})"


def fingerprint_sql(name: str) -> str:
    """Return SQL for a 64-bit hash of a value of any type, preserving nulls.

    Aggregating hashes keeps the aggregation buffer fixed-size and stays within codegen, regardless
    of string length. Any two distinct values collide with probability 2**-64.
    """
    return f"IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"


def ascii_lower(text: str | Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_day(name: str) -> Column:
    """Parse an ISO date or datetime string as a date, without time zone conversion."""
    return F.expr(parse_sql(name, DateType()))


def format_day(name: str, separator: str = "-") -> Column:
    """Format a date as year, month and day. Unlike ``date_format``, this involves no time zone."""
    return F.replace(F.col(name).cast("string"), F.lit("-"), F.lit(separator))


def to_iso_date(name: str, formats: Sequence[str]) -> Column:
    """Convert date strings matching any of ``formats`` to ISO, leaving other values unchanged."""
    return F.coalesce(
        *(F.try_to_date(name, pattern).cast("string") for pattern in formats), name
    )


def parse_percent(name: str) -> Column:
    """Parse a percentage string on a 0 to 100 scale: '12.5%' and '12.5' both return 12.5."""
    number_sql = f"replace({quoted(name)}, '%', '')"
    return F.expr(
        f"IF({number_sql} RLIKE r'{NUMBER_PATTERN}', try_cast({number_sql} AS DOUBLE), NULL)"
    )


def parse_status(name: str, parsed: Column) -> Column:
    """Return 'ok' if ``parsed`` is not null, else 'missing' or 'unreadable' per the raw string."""
    return (
        F.when(parsed.isNotNull(), "ok")
        .when(F.expr(is_missing_sql(name)), "missing")
        .otherwise("unreadable")
    )


def infer_narrowest_type(name: str) -> Column:
    """Return the index in ``TEXT_TYPES`` of the narrowest type that can represent the string."""
    value = quoted(name)
    return F.expr(f"""CASE WHEN {is_missing_sql(name)} THEN 0
                 WHEN NOT {value} RLIKE r'{NUMBER_PATTERN}' THEN 3
                 WHEN contains({value}, '.') OR try_cast({value} AS BIGINT) IS NULL THEN 2
                 ELSE 1 END""")
