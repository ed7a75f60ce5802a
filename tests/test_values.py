"""Parsing of dates, numbers, percentages and CSV fields. The malformed inputs are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import make_extract_df, make_df, line, collect_sorted
from tillbook.functions.csv_text import count_fields_sql, split_fields_sql
from tillbook.functions.values import (
    MISSING_MARKERS,
    format_day,
    parse_percent,
    parse_sql,
    null_if_missing_sql,
)
from tillbook.model import COUNT_TYPE, DATE, ID_TYPE, MONEY_TYPE
from tillbook.operators.conform import get_invalid_rows, get_valid_rows, filter_by_days

PARSE_CASES = [
    (
        DATE,
        {
            "2025-06-16": date(2025, 6, 16),
            "2025-06-16 23:59:59": date(2025, 6, 16),
            "0001-01-01T00:00:00": date(1, 1, 1),
            **dict.fromkeys(
                ["2025", "2025-02-30", "0000-01-01", "2025-06-16\n", " 2025-06-16"]
            ),
            **dict.fromkeys(["2025-06-16 24:00:00", "2025-06-16T10:00:00Z", "NA"]),
        },
    ),
    (
        MONEY_TYPE,
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.004" + "9" * 60: Decimal("1.00"),
            " +.5 ": Decimal("0.50"),
            "0" * 60 + "7.": Decimal("7.00"),
            "99999999.994": Decimal("99999999.99"),
            **dict.fromkeys(["99999999.995", "1e2", "1,5", ".", "\t1", "NaN"]),
        },
    ),
    (
        ID_TYPE,
        {"2.0": 2, ".0": 0, str(2**63 - 1): 2**63 - 1, str(2**63): None, "2.5": None},
    ),
    (COUNT_TYPE, {"-2147483648": -(2**31), "2147483648": None}),
]


def evaluate_expression(spark, texts, expression) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("data_type", "expected"), PARSE_CASES)
def test_parsing_is_strict_and_never_raises(
    spark, configure, data_type, expected, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    assert (
        evaluate_expression(spark, expected, F.expr(parse_sql("text", data_type)))
        == expected
    )


def test_format_day_preserves_date_skipped_by_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    day_df = spark.sql("SELECT DATE '2011-12-30' AS day")
    formatted_df = day_df.select(format_day("day"), format_day("day", separator=""))
    assert formatted_df.first() == ("2011-12-30", "20111230")


def test_parses_percentages(spark):
    expected = {
        "12.50%": 12.5,
        "12.5 %": 12.5,
        "-3": -3.0,
        "150%": 150.0,
        "%": None,
        "10,0%": None,
    }
    assert evaluate_expression(spark, expected, parse_percent("text")) == expected


def test_only_exact_missing_markers_become_null(spark):
    expected = dict.fromkeys(MISSING_MARKERS) | {
        text: text for text in (" ", "na", "NA ", "0")
    }
    assert (
        evaluate_expression(spark, expected, F.expr(null_if_missing_sql("text")))
        == expected
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(st.lists(st.text('a", \\é😀', max_size=5), min_size=2), min_size=1)
)
def test_split_fields_round_trips_stdlib_csv_writer(spark, records):
    expected = {}
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        expected[buffer.getvalue()] = record
    assert (
        evaluate_expression(spark, expected, F.expr(split_fields_sql("text")))
        == expected
    )
    field_counts = evaluate_expression(
        spark, expected, F.expr(count_fields_sql("text"))
    )
    assert field_counts == {text: len(record) for text, record in expected.items()}


def test_split_fields_handles_very_long_quoted_field(spark):
    text = '"' + 'a,""' * 100_000 + '",b'
    assert evaluate_expression(spark, [text], F.expr(split_fields_sql("text")))[
        text
    ] == ['a,"' * 100_000, "b"]


def test_extract_is_split_into_valid_and_invalid_rows(spark):
    extract_df = make_extract_df(
        spark,
        line(size="😀" * 20, email="NA"),
        line(size="x" * 21, quantity=None, signup_date="2025-02-30"),
        line(sale_date="null"),
    )
    assert collect_sorted(get_valid_rows(extract_df), "line_no", "email") == [(1, None)]
    assert collect_sorted(
        get_invalid_rows(extract_df), "line_no", "sale_date", "faults"
    ) == [
        (
            2,
            "2025-06-16",
            ["quantity:missing", "signup_date:unreadable", "size:too_long"],
        ),
        (3, "null", ["sale_date:missing"]),
    ]


def test_day_filter_ignores_time_of_day(spark):
    dates = [
        "2025-06-16 23:59:59",
        "2025-06-16T00:00:00",
        "2025-06-17",
        "2025-06-16x",
        "",
        None,
    ]
    extract_df = make_extract_df(spark, *(line(sale_date=text) for text in dates))
    assert collect_sorted(
        filter_by_days(extract_df, [date(2025, 6, 16)]), "line_no"
    ) == [(1,), (2,)]
