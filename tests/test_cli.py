"""End-to-end CLI tests, from CSV ingestion to export."""

import json

import pytest

from tests.rows import make_df, line, collect_sorted, write_lines_csv
from tillbook import cli
from tillbook.sources.dataset import DELETE_REQUESTS_SCHEMA, KEY_CHANGES_SCHEMA


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON lines."""

    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        stdout_lines = capsys.readouterr().out.splitlines()
        return exit_code, [
            json.loads(text) for text in stdout_lines if text.startswith("{")
        ]

    return run_command


@pytest.fixture
def source(tmp_path):
    lines = [line(), line(item_id=2), line(sale_date="2025-06-18", unit_price="cheap")]
    return write_lines_csv(tmp_path / "inbox" / "sales.csv", lines)


def test_load_verify_and_export(spark, run, source, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "tables")
    exit_code, (report,) = run(
        "ingest-day", "20250616", "--source", source, *warehouse_args
    )
    assert (exit_code, report["status"]) == (0, "success")
    assert (report["rows_read"], report["rows_kept"]) == (3, 2)
    expected_counts = {"customers": 1, "products": 1, "sales": 1, "sale_items": 2}
    assert report["rows_sent"] == expected_counts
    assert run("verify", *warehouse_args) == (
        0,
        [expected_counts | {"orphaned_sales": 0}],
    )
    assert run("export", *warehouse_args, "--output", tmp_path / "flat")[0] == 0
    assert spark.read.csv(str(tmp_path / "flat"), header=True).count() == 2


def test_loaded_tables_support_queries_updates_and_reports(spark, run, tmp_path):
    second_line = line(item_id=2, sale_id=2, customer_id=2, item_total=25)
    source_args = (
        "--source",
        write_lines_csv(tmp_path / "sales.csv", [line(), second_line]),
    )
    warehouse_args = ("--warehouse", tmp_path / "tables")

    def run_and_read_result(*command):
        result_dir = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        assert run(*command, "--result", result_dir)[0] == 0
        return spark.read.parquet(str(result_dir))

    for _ in range(2):
        run("ingest-day", "20250616", *source_args, *warehouse_args)
    assert collect_sorted(
        run_and_read_result(
            "sql", "SELECT count(*) AS n FROM customers", *warehouse_args
        )
    ) == [(2,)]

    requests_df = make_df(spark, [(1, 1, None, 1), (2, 2)], DELETE_REQUESTS_SCHEMA)
    requests_df.write.parquet(str(tmp_path / "requests"))
    delete_args = ("--requests", tmp_path / "requests", *warehouse_args)
    assert run("delete-sales", *delete_args) == (
        0,
        [{"deleted_sale_items": 1, "deleted_sales": 1}],
    )
    _, status_counts = run(
        "delete-unused", *delete_args, "--refused", tmp_path / "blocked"
    )
    assert status_counts == [
        {"status": "applied", "count": 1},
        {"status": "refused", "count": 1},
    ]
    make_df(spark, [(1, 2, 1)], KEY_CHANGES_SCHEMA).write.parquet(
        str(tmp_path / "changes")
    )
    renumber_args = (
        "--changes",
        tmp_path / "changes",
        "--refused",
        tmp_path / "refused",
    )
    assert run("renumber", *renumber_args, *warehouse_args) == (0, [{"applied": 1}])
    assert run(
        "repair", *source_args, *warehouse_args, "--rejected", tmp_path / "orphans"
    ) == (0, [])

    join_query = (
        "SELECT sale_id, customer_id FROM sales JOIN customers USING (customer_id)"
    )
    assert collect_sorted(run_and_read_result("sql", join_query, *warehouse_args)) == [
        (2, 1)
    ]
    revenue_df = run_and_read_result(
        "run", "channel_revenue_report", tmp_path / "tables"
    )
    assert collect_sorted(revenue_df.filter("depth = 0"), "n_sales", "revenue") == [
        (1, 25)
    ]
    assert {"folder": f"{tmp_path}/tables/sales/revision=1"} in run(
        "superseded", *warehouse_args
    )[1]


def test_profile_accepts_arbitrary_csv_schema(spark, run, tmp_path):
    (tmp_path / "tills.csv").write_text("item_id,till,till\n1,2.5,NA\n2,2.5\n")
    assert (
        run(
            "profile", "--source", tmp_path / "tills.csv", "--output", tmp_path / "out"
        )[0]
        == 0
    )
    column_stats_df = spark.read.parquet(str(tmp_path / "out" / "columns"))
    assert collect_sorted(
        column_stats_df, "column_name", "inferred_type", "n_missing", "n_distinct"
    ) == [
        ("item_id", "integer", 0, 2),
        ("till", "empty", 2, 0),
        ("till", "float", 0, 1),
    ]
    file_stats_df = spark.read.parquet(str(tmp_path / "out" / "files"))
    assert collect_sorted(file_stats_df, "file_name", "n_rows", "n_columns") == [
        ("tills.csv", 2, 3)
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "preview")).count() == 2


def test_ingest_range_reports_each_day_and_fails_if_any_is_rejected(
    run, source, tmp_path
):
    exit_code, reports = run(
        "ingest-range",
        "20250616",
        "2025-06-18",
        "--source",
        source,
        "--warehouse",
        tmp_path / "t",
    )
    assert (exit_code, [report["status"] for report in reports]) == (
        1,
        ["success", "no_data", "failed"],
    )


def test_faults_command_lists_validation_errors_for_rejected_day(run, source, tmp_path):
    expected = [{"day": "2025-06-18", "fault": "unit_price:unreadable", "count": 1}]
    assert run("faults", "--source", source, "--rejected", tmp_path / "bad") == (
        0,
        expected,
    )


def test_profile_and_normalize_full_extract(run, source, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "tables")
    assert run("profile", "--source", source, "--output", tmp_path / "report")[0] == 0
    assert (tmp_path / "report" / "extract" / "metrics").is_dir()
    assert (
        run(
            "normalize",
            "--source",
            source,
            *warehouse_args,
            "--rejected",
            tmp_path / "bad",
        )[0]
        == 0
    )
    assert run("verify", *warehouse_args)[1][0]["sale_items"] == 2


def test_nightly_steps_run_as_separate_commands(run, source, tmp_path):
    stage_args = ("--stage", tmp_path / "stage")
    assert run("stage-day", "2025-06-18", "--source", source, *stage_args)[0] == 0
    exit_code, report = run(
        "load-stage", "2025-06-18", *stage_args, "--warehouse", tmp_path / "tables"
    )
    assert (exit_code, [row["status"] for row in report]) == (1, ["failed"] * 4)


def test_check_and_ingest_inbox_files(run, source, tmp_path):
    inbox_args = ("--inbox", tmp_path / "inbox")
    exit_code, (file_stats,) = run("check-files", *inbox_args)
    assert (exit_code, file_stats["file_name"], file_stats["n_records"]) == (
        0,
        "sales.csv",
        3,
    )
    output_args = (
        "--progress",
        tmp_path / "progress",
        "--warehouse",
        tmp_path / "tables",
    )
    assert run("ingest-files", *inbox_args, *output_args) == (
        0,
        [{"rejected_so_far": 1}],
    )


def test_missing_source_or_warehouse_fails(run, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "tables")
    assert run(
        "ingest-day", "20250616", "--source", tmp_path / "absent.csv", *warehouse_args
    ) == (1, [])
    assert run("verify", *warehouse_args) == (1, [])


@pytest.mark.parametrize(
    "days", [("ingest-day", "20250230"), ("ingest-range", "20250617", "20250616")]
)
def test_invalid_dates_are_rejected_before_spark_starts(monkeypatch, days):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*days, "--source", "sales.csv", "--warehouse", "tables"])
    assert exc_info.value.code == 2


def test_run_passes_options_to_dataset_job(spark, run, shop_data, tmp_path):
    assert (
        run("run", "preview_rows", shop_data, "--n", 7, "--result", tmp_path / "out")[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7
