"""Test reading and writing CSV files on disk."""

import gzip

import pytest

from tests.rows import line, collect_sorted
from tillbook.operators.records import ParsedCsvFiles, merge_multiline_records
from tillbook.queries import deliveries, storage
from tillbook.sources.inbox import read_inbox

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


def test_merges_quoted_multiline_records_with_unknown_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"a\n\n""b"",\nc"\n2,d\n')
    lines_df = merge_multiline_records(read_inbox(spark, str(tmp_path / "a.csv")))
    assert collect_sorted(ParsedCsvFiles(lines_df).first_records()) == [
        ("a.csv", 1, ["1", 'a\n\n"b",\nc']),
        ("a.csv", 2, ["2", "d"]),
    ]


def test_read_inbox_preserves_per_file_line_numbers(spark, configure, tmp_path):
    configure(SMALL_SPLIT_CONF)
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 1500)]
    (tmp_path / "a b+%é.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "part-7.csv").write_text("whole")
    (tmp_path / "z.csv").mkdir()
    (tmp_path / "z.csv" / "part-1.gz").write_bytes(gzip.compress(b"y\n"))
    (tmp_path / "z.csv" / "part-0").write_bytes(b"x\n")
    assert collect_sorted(
        read_inbox(spark, str(tmp_path)), "file_name", "line_no", "line_text"
    ) == [
        *(("a b+%é.csv", line_no, text) for line_no, text in enumerate(lines, start=1)),
        ("part-7.csv", 1, "whole"),
        ("z.csv", 1, "x"),
        ("z.csv", 2, "y"),
    ]


def test_every_record_is_either_scanned_or_malformed(spark, odd_data, tmp_path):
    scanned = collect_sorted(
        deliveries.csv_scan(spark, odd_data, str(tmp_path)), "file_name", "line_no"
    )
    malformed = collect_sorted(
        spark.read.parquet(str(tmp_path / "malformed")), "file_name", "line_no"
    )
    file_stats = deliveries.csv_file_check(spark, odd_data).collect()
    assert len(malformed) == sum(row.n_malformed for row in file_stats) > 0
    assert len({*scanned, *malformed}) == sum(row.n_records for row in file_stats)


def test_csv_export_round_trips_joined_tables(spark, shop_data, tmp_path):
    flat_df = storage.export_flat_extract(spark, shop_data, str(tmp_path))
    written_df = spark.read.csv(str(tmp_path / "extract"), header=True, escape='"')
    expected_df = flat_df.selectExpr(
        *(f"nullif(string({name}), '')" for name in flat_df.columns)
    )
    assert written_df.columns == flat_df.columns
    assert collect_sorted(written_df) == collect_sorted(expected_df)
