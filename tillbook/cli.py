"""Command-line interface: ``python -m tillbook <command>``.

Exits with 0 on success (including a day with no data), 1 if a day was rejected, a check found
orphaned rows or a job raised an error, and 2 for invalid arguments. Arguments are validated before
Spark starts.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tillbook.days import as_day, day_range
from tillbook.operators.conform import get_invalid_rows, with_sale_day
from tillbook.operators.constraints import compute_load_checks
from tillbook.operators.load_status import FAILED
from tillbook.operators.normalize import denormalize
from tillbook.operators.records import ParsedCsvFiles, merge_multiline_records
from tillbook.plans import maintenance, nightly
from tillbook.plans.daily_load import load_days
from tillbook.plans.first_load import run_initial_load
from tillbook.plans.profile_report import profile_csv, profile_files
from tillbook.queries.catalog import discover_jobs
from tillbook.scratch import materialize, temporary_steps, write_and_read
from tillbook.session import build_session
from tillbook.sources.database import Database
from tillbook.sources.dataset import DELETE_REQUESTS_SCHEMA, KEY_CHANGES_SCHEMA
from tillbook.sources.extract import Extract
from tillbook.sources.flat_csv import CsvSource, write_csv
from tillbook.sources.inbox import read_inbox
from tillbook.sources.warehouse import LoadTarget, Warehouse, run_sql
from tillbook.streaming.file_ingest import ingest_files
from tillbook.streaming.runner import BATCH_BYTES

log = logging.getLogger(__name__)

# Read credentials from the environment to keep them out of process lists and shell history.
JDBC_ENV_VARS = {"user": "TILLBOOK_JDBC_USER", "password": "TILLBOOK_JDBC_PASSWORD"}
MAX_ROWS_SHOWN = 100

Args = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "first" in args and args.first > args.last:
        parser.error(f"the first day, {args.first}, is after the last, {args.last}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        spark = build_session()
        with temporary_steps(spark):
            return args.run(spark, args) or 0
    except (AnalysisException, SparkRuntimeException, OSError, ValueError) as error:
        log.error("%s failed: %s", args.command, error)
    except Exception:
        log.exception("%s failed", args.command)
    return 1


def _create_tables(spark: SparkSession, args: Args) -> None:
    """Create the four empty tables with their declared schemas and keys."""
    _build_target(spark, args).create()


def _ingest_day(spark: SparkSession, args: Args) -> int:
    """Load one day of the CSV extract into the four tables."""
    return _load_days(spark, args, [args.day])


def _ingest_range(spark: SparkSession, args: Args) -> int:
    """Backfill a date range in one job. A rejected day does not block the others."""
    return _load_days(spark, args, day_range(args.first, args.last))


def _ingest_files(spark: SparkSession, args: Args) -> None:
    """Load the CSV files that have arrived in a folder since the last run."""
    target = _build_target(spark, args)
    rejected_df = ingest_files(
        spark, args.inbox, target, args.progress, args.every, args.max_bytes
    )
    print(json.dumps({"rejected_so_far": rejected_df.count()}))


def _stage_day(spark: SparkSession, args: Args) -> None:
    """Nightly step 1: stage one day of the CSV extract as JSON."""
    nightly.extract_step(spark, args.day, _build_source(args), args.stage)


def _load_stage(spark: SparkSession, args: Args) -> int:
    """Nightly step 2: load the staged day."""
    return _print_run_report(
        nightly.load_step(spark, args.day, args.stage, _build_target(spark, args))
    )


def _run_nightly(spark: SparkSession, args: Args) -> int:
    """Run both nightly steps with retries."""
    target = _build_target(spark, args)
    return _print_run_report(
        nightly.run_nightly(spark, args.day, _build_source(args), args.stage, target)
    )


def _normalize(spark: SparkSession, args: Args) -> None:
    """Populate the four tables from all valid rows of the CSV extract."""
    run_initial_load(
        _build_source(args).read(spark), Warehouse(spark, args.warehouse), args.rejected
    )


def _profile(spark: SparkSession, args: Args) -> None:
    """Write and show a profile of arbitrary CSV files, plus quality metrics for a sales extract."""
    lines_df = read_inbox(spark, args.source)
    if args.multi_line:
        lines_df = materialize(merge_multiline_records(lines_df))
    report = profile_files(lines_df, args.output)
    report.preview.orderBy("file_name", "record_no").show(truncate=MAX_ROWS_SHOWN)
    report.columns.orderBy("file_name", "column_position").show(
        MAX_ROWS_SHOWN, truncate=False
    )
    if report.shows_one_extract():
        metrics_df = profile_csv(
            spark, _build_source(args), f"{args.output}/extract"
        ).metrics
        metrics_df.filter("subject = 'extract'").drop("subject").show(truncate=False)


def _report_faults(spark: SparkSession, args: Args) -> None:
    """Write the CSV extract's invalid rows with their validation faults, and count faults by day."""
    rejected_df = write_and_read(
        get_invalid_rows(_build_source(args).read(spark)), args.rejected
    )
    faults_df = with_sale_day(rejected_df).selectExpr(
        "string(sale_day) AS day", "explode(faults) AS fault"
    )
    _print_rows(faults_df.groupBy("day", "fault").count().orderBy("day", "fault"))


def _check_files(spark: SparkSession, args: Args) -> None:
    """Validate the header and record structure of each CSV file in a folder."""
    _print_rows(
        ParsedCsvFiles(read_inbox(spark, args.inbox)).file_shapes().orderBy("file_name")
    )


def _verify(spark: SparkSession, args: Args) -> int:
    """Count the rows in each table and the orphaned sales (those with no matching customer)."""
    counts = dict(
        compute_load_checks(
            _require_existing(_build_target(spark, args)).read()
        ).collect()
    )
    print(json.dumps(counts))
    return int(counts["orphaned_sales"] > 0)


def _export(spark: SparkSession, args: Args) -> None:
    """Denormalize the four tables and export them as flat CSV files."""
    write_csv(
        denormalize(_require_existing(_build_target(spark, args)).read()), args.output
    )


def _run_sql(spark: SparkSession, args: Args) -> None:
    """Run a SQL query on customers, products, sales and sale_items."""
    _write_or_show(
        run_sql(_require_existing(_build_target(spark, args)), args.query), args.result
    )


def _delete_sales(spark: SparkSession, args: Args) -> None:
    """Delete the requested sales and cascade to their line items."""
    requests_df = spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(args.requests)
    print(
        json.dumps(
            maintenance.delete_sales(_open_existing_warehouse(spark, args), requests_df)
        )
    )


def _delete_unused(spark: SparkSession, args: Args) -> None:
    """Delete the requested customers and products, rejecting requests with a key still in use."""
    requests_df = spark.read.schema(DELETE_REQUESTS_SCHEMA).parquet(args.requests)
    outcomes_df = maintenance.delete_unused(
        _open_existing_warehouse(spark, args), requests_df, args.refused
    )
    _print_rows(outcomes_df.groupBy("status").count().orderBy("status"))


def _remap_keys(spark: SparkSession, args: Args) -> None:
    """Remap customer, product and sale keys, and update the foreign keys that reference them."""
    changes_df = spark.read.schema(KEY_CHANGES_SCHEMA).parquet(args.changes)
    applied_df = maintenance.renumber(
        _open_existing_warehouse(spark, args), changes_df, args.refused
    )
    print(json.dumps({"applied": applied_df.count()}))


def _repair(spark: SparkSession, args: Args) -> None:
    """Restore missing parent rows from the CSV extract and quarantine the remaining orphans."""
    extract_df = materialize(_build_source(args).read(spark))
    repair = maintenance.repair_references(
        _open_existing_warehouse(spark, args), extract_df, args.rejected
    )
    _print_rows(repair.actions().groupBy("table_name", "action").count())


def _list_superseded(spark: SparkSession, args: Args) -> None:
    """List the folders that the tables no longer need, for a retention job to expire."""
    for table in _open_existing_warehouse(spark, args).tables.values():
        for folder in table.superseded():
            print(json.dumps({"folder": folder}))


def _run_job(spark: SparkSession, args: Args) -> None:
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    _write_or_show(args.job(spark, args.data_dir, **options), args.result)


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(MAX_ROWS_SHOWN)


def _load_days(spark: SparkSession, args: Args, days: Sequence[date]) -> int:
    extract = Extract.from_csv(spark, _build_source(args))
    reports = load_days(extract, days, _build_target(spark, args))
    for report in reports:
        print(json.dumps(asdict(report), default=str))
    return int(any(report.status == FAILED for report in reports))


def _build_source(args: Args) -> CsvSource:
    return CsvSource(
        args.source, args.multi_line, tuple(args.date_format or ()), args.order_column
    )


def _build_target(spark: SparkSession, args: Args) -> LoadTarget:
    if args.warehouse:
        return Warehouse(spark, args.warehouse)
    credentials = {
        name: os.environ[var]
        for name, var in JDBC_ENV_VARS.items()
        if var in os.environ
    }
    return Database(spark, args.jdbc_url, credentials)


def _open_existing_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return _require_existing(Warehouse(spark, args.warehouse))


def _require_existing(target: LoadTarget) -> LoadTarget:
    if not target.exists():
        raise FileNotFoundError("the four tables have not been created there")
    return target


def _print_run_report(report_df: DataFrame) -> int:
    rows = report_df.collect()
    for row in rows:
        print(json.dumps(row.asDict()))
    return int(rows[0].status == FAILED)


def _print_rows(rows: DataFrame) -> None:
    for row in rows.toLocalIterator():
        print(json.dumps(row.asDict()))


def _parse_day_arg(text: str) -> date:
    try:
        return as_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


_ARGUMENTS = {
    "day": {"type": _parse_day_arg, "help": "YYYYMMDD or YYYY-MM-DD"},
    "first": {"type": _parse_day_arg, "help": "the first day to load"},
    "last": {"type": _parse_day_arg, "help": "the last day to load"},
    "query": {"help": "a query in Spark SQL"},
    "--source": {
        "required": True,
        "help": "the CSV extract: a file, a folder or a bucket URI",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "quoted values may hold line breaks",
    },
    "--date-format": {
        "action": "append",
        "help": "a date pattern besides ISO, such as d/M/yyyy",
    },
    "--order-column": {
        "help": "a column of integers that orders the rows, in place of file order"
    },
    "--warehouse": {"required": True, "help": "folder of the four Parquet tables"},
    "--stage": {"required": True, "help": "folder of the staged days"},
    "--inbox": {"required": True, "help": "folder in which CSV files arrive"},
    "--progress": {
        "required": True,
        "help": "folder for the checkpoint and the rejected records",
    },
    "--every": {
        "help": "keep running, and look for files at this interval, such as '5 minutes'"
    },
    "--max-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "how much to load at a time",
    },
    "--requests": {
        "required": True,
        "help": "Parquet of request_id and the keys to delete",
    },
    "--changes": {
        "required": True,
        "help": "Parquet of change_id and old and new keys",
    },
    "--refused": {
        "required": True,
        "help": "new folder for what is refused, with the reasons",
    },
    "--result": {"help": "new folder for the result; else its top is shown"},
    "--rejected": {"required": True, "help": "new folder for the bad rows"},
    "--output": {"required": True, "help": "new folder to write to"},
}
_OPTION_TYPES = {str: str, str | None: str, int: int, int | None: int, float: float}
_SOURCE_ARGS = ("--source", "--multi-line", "--date-format", "--order-column")
_TARGET_ARGS = "--warehouse or --jdbc-url"
_COMMANDS = {
    "create-tables": (_create_tables, _TARGET_ARGS),
    "ingest-day": (_ingest_day, "day", *_SOURCE_ARGS, _TARGET_ARGS),
    "ingest-range": (_ingest_range, "first", "last", *_SOURCE_ARGS, _TARGET_ARGS),
    "ingest-files": (
        _ingest_files,
        "--inbox",
        "--progress",
        "--every",
        "--max-bytes",
        _TARGET_ARGS,
    ),
    "stage-day": (_stage_day, "day", *_SOURCE_ARGS, "--stage"),
    "load-stage": (_load_stage, "day", "--stage", _TARGET_ARGS),
    "nightly": (_run_nightly, "day", *_SOURCE_ARGS, "--stage", _TARGET_ARGS),
    "normalize": (_normalize, *_SOURCE_ARGS, "--warehouse", "--rejected"),
    "profile": (_profile, *_SOURCE_ARGS, "--output"),
    "faults": (_report_faults, *_SOURCE_ARGS, "--rejected"),
    "check-files": (_check_files, "--inbox"),
    "verify": (_verify, _TARGET_ARGS),
    "export": (_export, _TARGET_ARGS, "--output"),
    "sql": (_run_sql, "query", _TARGET_ARGS, "--result"),
    "delete-sales": (_delete_sales, "--requests", "--warehouse"),
    "delete-unused": (_delete_unused, "--requests", "--warehouse", "--refused"),
    "renumber": (_remap_keys, "--changes", "--warehouse", "--refused"),
    "repair": (_repair, *_SOURCE_ARGS, "--warehouse", "--rejected"),
    "superseded": (_list_superseded, "--warehouse"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            if argument == _TARGET_ARGS:
                target_group = subparser.add_mutually_exclusive_group(required=True)
                target_group.add_argument(
                    "--warehouse", help=_ARGUMENTS["--warehouse"]["help"]
                )
                target_group.add_argument(
                    "--jdbc-url", help="database of the four tables"
                )
            else:
                subparser.add_argument(argument, **_ARGUMENTS[argument])
    _add_job_subparsers(
        subparsers.add_parser("run", help="Run one of the jobs over a dataset folder.")
    )
    return parser


def _add_job_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(run=_run_job, job=job)
        subparser.add_argument(
            "data_dir", help="the dataset folder, or that of a warehouse"
        )
        subparser.add_argument("--result", **_ARGUMENTS["--result"])
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            option_type = _OPTION_TYPES[option.annotation]
            subparser.add_argument(flag, type=option_type, default=option.default)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after the dataset folder that can be parsed as CLI options."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter for parameter in parameters if parameter.annotation in _OPTION_TYPES
    ]
