"""Streaming results are independent of batch boundaries, and no data is lost on restart."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    FailingWarehouse,
    make_arrow_table,
    contents,
    in_order,
    line,
    collect_sorted,
    write_lines_csv,
)
from tillbook.model import SOURCE_COLUMNS
from tillbook.queries import streams
from tillbook.sources import dataset
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import file_ingest, monitors, runner
from tillbook.streaming.file_ingest import ingest_files
from tillbook.streaming.runner import stream_extract

MONITORS = {
    "stream_dedup_lines": monitors.drop_resends,
    "stream_sale_totals": monitors.keep_sale_totals,
    "stream_daily_quality": monitors.keep_daily_quality,
    "stream_dependency_alerts": monitors.alert_on_conflicts,
    "stream_catalog_check": monitors.check_catalog,
}


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return tmp_path / "arrivals"


def write_input_batch(input_dir, *lines):
    path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(in_order(lines), dataset.EXTRACT_SCHEMA), path)


def test_uses_rocksdb_state_store_and_restores_session_conf(spark, arrivals):
    original_conf = spark.conf.getAll
    write_input_batch(arrivals, line())
    monitors.keep_daily_quality(
        stream_extract(spark, str(arrivals)), str(arrivals.parent / "job")
    )
    assert (
        "RocksDB"
        in (arrivals.parent / "job" / "progress" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("n_files", "files_per_partition", "n_batches", "n_partitions"),
    [(4, 1 / 4, 2, 8), (1, 1 / 11.5, 1, 12)],
)
def test_backlog_is_split_into_batches_that_fit_partition_capacity(
    spark, tmp_path, monkeypatch, n_files, files_per_partition, n_batches, n_partitions
):
    original_conf = spark.conf.getAll
    extract_dir = tmp_path / "sales_extract.parquet"
    extract_dir.mkdir()
    for _ in range(n_files):
        write_input_batch(extract_dir, line(), line(quantity=2), line())
    file_bytes = (extract_dir / "0.parquet").stat().st_size
    monkeypatch.setattr(
        runner, "PARTITION_BYTES", int(file_bytes * files_per_partition) + 1
    )
    deduplicated_df = streams.stream_dedup_lines(
        spark, str(tmp_path), str(tmp_path / "job")
    )
    assert collect_sorted(deduplicated_df, "quantity") == [(1,), (2,)]
    checkpoint_dir = tmp_path / "job" / "progress"
    assert len(list((checkpoint_dir / "commits").glob("[0-9]*"))) == n_batches
    state_metadata_df = spark.read.format("state-metadata").load(str(checkpoint_dir))
    assert set(collect_sorted(state_metadata_df, "numPartitions")) == {(n_partitions,)}
    assert spark.conf.getAll == original_conf


def test_file_with_old_modification_time_is_not_skipped(spark, arrivals):
    def count_rows():
        stream_df = stream_extract(spark, str(arrivals))
        return (
            monitors.keep_daily_quality(stream_df, str(arrivals.parent / "job"))
            .first()
            .n_rows
        )

    write_input_batch(arrivals, line())
    assert count_rows() == 1
    write_input_batch(arrivals, line())
    one_year_ago = time.time() - 365 * 86_400
    os.utime(arrivals / "1.parquet", (one_year_ago, one_year_ago))
    assert count_rows() == 2


def test_alert_is_emitted_immediately_and_updated_by_late_row(spark, arrivals):
    def ingest_and_get_alerts(line_no, country):
        write_input_batch(arrivals, line(line_no=line_no, country=country))
        stream_df = stream_extract(spark, str(arrivals))
        return collect_sorted(
            monitors.alert_on_conflicts(stream_df, str(arrivals.parent / "job"))
        )

    assert ingest_and_get_alerts(5, "FR") == []
    assert ingest_and_get_alerts(9, "DE") == [(1, "country", "FR", 5, "DE", 9)]
    assert ingest_and_get_alerts(2, "DE") == [(1, "country", "DE", 2, "FR", 5)]


def test_written_but_uncommitted_batch_is_counted_exactly_once(
    spark, arrivals, monkeypatch
):
    def run_stream():
        stream_df = stream_extract(spark, str(arrivals))
        return monitors.keep_sale_totals(stream_df, str(arrivals.parent / "job"))

    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, updates):
        original_upsert(table, updates)
        raise OSError("lost power")

    write_input_batch(arrivals, line(), line())
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        with pytest.raises(StreamingQueryException, match="lost power"):
            run_stream()
    write_input_batch(arrivals, line())
    assert collect_sorted(run_stream(), "n_lines", "total_amount") == [(3, 30)]


def test_file_ingest_is_consistent_across_batching_and_crash_recovery(spark, tmp_path):
    def run_ingest(name, *failures):
        warehouse = FailingWarehouse(
            spark, str(tmp_path / name / "tables"), failures=failures
        )
        rejected_df = ingest_files(
            spark, str(inbox), warehouse, str(tmp_path / name / "job")
        )
        return contents(warehouse.read()), collect_sorted(
            rejected_df, "file_name", "line_no", "reason"
        )

    inbox = tmp_path / "inbox"
    write_lines_csv(
        inbox / "1.csv", [line(country="FR"), line(item_id=2, quantity="two")]
    )
    run_ingest("apart")
    write_lines_csv(
        inbox / "2.csv", [line(item_id=3, item_total="2.005")] * 2, SOURCE_COLUMNS[::-1]
    )
    with (inbox / "2.csv").open("a") as file:
        file.write("," * len(SOURCE_COLUMNS))
    with pytest.raises(StreamingQueryException, match="lost power"):
        run_ingest("apart", "sale_items")
    tables, rejected = run_ingest("apart")

    assert rejected == [("1.csv", 3, "quantity:unreadable"), ("2.csv", 4, "malformed")]
    assert tables["customers"] == [(1, *[None] * 7)]
    assert str(tables["sales"][0][-1]) == "4.02"
    assert [row[0] for row in tables["sale_items"]] == [1, 3]
    assert run_ingest("together") == (tables, rejected)

    written_paths = sorted((tmp_path / "apart" / "tables").rglob("*"))
    run_ingest("apart")
    assert sorted((tmp_path / "apart" / "tables").rglob("*")) == written_paths


def test_backlog_loads_in_whole_file_batches_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    write_lines_csv(inbox / "2.csv", [line(item_id=3, sale_id=2, country="DE")])
    write_lines_csv(inbox / "1.csv" / "part-0", [line(country="FR")])
    last_line = (inbox / "1.csv" / "part-0").read_text().splitlines()[-1]
    (inbox / "1.csv" / "part-1").write_text(last_line)
    original_read_inbox = file_ingest.read_inbox
    batches = []

    def flaky_read_inbox(spark, inbox_dir, file_names):
        batches.append(file_names)
        if len(batches) == 2:
            raise OSError("lost power")
        return original_read_inbox(spark, inbox_dir, file_names)

    monkeypatch.setattr(file_ingest, "read_inbox", flaky_read_inbox)
    with pytest.raises(StreamingQueryException, match="lost power"):
        ingest_files(spark, str(inbox), warehouse, str(tmp_path / "job"), max_bytes=1)
    ingest_files(spark, str(inbox), warehouse, str(tmp_path / "job"), max_bytes=1)
    assert batches == [["1.csv"], ["2.csv"], ["2.csv"]]
    assert collect_sorted(warehouse.read()["customers"], "country") == [("DE",)]
    assert collect_sorted(warehouse.read()["sales"], "sale_id", "total_amount") == [
        (1, 20),
        (2, 10),
    ]


def test_sale_totals_batch_does_not_rewrite_other_date_partitions(spark, arrivals):
    def ingest_and_list_files(row):
        write_input_batch(arrivals, row)
        stream_df = stream_extract(spark, str(arrivals))
        return set(
            monitors.keep_sale_totals(
                stream_df, str(arrivals.parent / "job")
            ).inputFiles()
        )

    assert ingest_and_list_files(line()) < ingest_and_list_files(
        line(sale_date="2025-06-17")
    )
