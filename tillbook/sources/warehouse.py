"""Parquet warehouse for the four normalized tables, and SQL access to any load target."""

import logging
import threading
from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import SALES, TABLES, Table, Tables, build_table_schema
from tillbook.operators.constraints import validate_constraints
from tillbook.session import run_concurrently
from tillbook.sources.keyed_table import (
    StagedWrite,
    KeyedTable,
    partition_by_date,
    partition_by_key_range,
)

log = logging.getLogger(__name__)
_view_registration_lock = threading.Lock()


class LoadTarget(Protocol):
    """The destination of a load: a ``Warehouse`` or a ``Database``."""

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        """Return whether all four tables exist."""

    def create(self) -> None:
        """Create any of the four tables that don't exist yet."""

    def prepare(self, table: Table, updates: DataFrame) -> Callable[[], None]:
        """Stage an upsert, invisible to readers. Return a callable that commits it atomically."""

    def read(self) -> Tables:
        """Return the current contents of the four tables."""

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key appears in ``keys_df``."""


def upsert_tables(target: LoadTarget, updates: Tables) -> None:
    """Upsert the four tables, committing parents first so an interruption leaves no orphan rows."""
    prepare_tasks = (
        partial(target.prepare, table, updates[table.name]) for table in TABLES
    )
    for table, commit in zip(
        TABLES, run_concurrently(target.spark, *prepare_tasks), strict=True
    ):
        commit()
        log.info("upserted %s", table.name)


def register_views(target: LoadTarget) -> None:
    """Register the current contents of the four tables as temp views under their table names."""
    for name, df in target.read().items():
        df.createOrReplaceTempView(name)


def run_sql(target: LoadTarget, query: str) -> DataFrame:
    """Run a SQL query against the four tables. The result reflects all completed loads."""
    with _view_registration_lock:
        register_views(target)
        return target.spark.sql(query)


def open_model_table(
    spark: SparkSession, root: str, table: Table, start: DataFrame | None = None
) -> KeyedTable:
    """Open a model table under ``root``. Sales are partitioned by date, the others by key range."""
    partitioning = (
        partition_by_date("sale_date")
        if table == SALES
        else partition_by_key_range(table.key)
    )
    path = f"{root}/{table.name}"
    return KeyedTable(
        spark, path, build_table_schema(table), [table.key], partitioning, start
    )


class Warehouse:
    """A Parquet warehouse with one ``KeyedTable`` per model table (see ``open_model_table``).

    ``start`` seeds it with external tables: each is read from its source until its first write.
    """

    def __init__(self, spark: SparkSession, root: str, start: Tables | None = None):
        self.spark = spark
        self.location = root.rstrip("/")
        self.tables = {
            table.name: open_model_table(
                spark, root, table, start[table.name] if start else None
            )
            for table in TABLES
        }

    def exists(self) -> bool:
        """Return whether all four tables have been written."""
        return all(table.exists() for table in self.tables.values())

    def create(self) -> None:
        """Create any missing tables with their declared types and constraints."""
        run_concurrently(self.spark, *(table.create for table in self.tables.values()))

    def read(self) -> Tables:
        """Return a snapshot of each of the four tables."""
        return {name: table.read() for name, table in self.tables.items()}

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key appears in ``keys_df``."""
        return self.tables[table.name].read_matching(keys_df)

    def prepare(self, table: Table, updates: DataFrame) -> Callable[[], None]:
        """Stage a rewrite of the affected partitions and return a callable that publishes it."""
        return partial(
            self.publish, table.name, self.tables[table.name].draft_upsert(updates)
        )

    def publish(self, name: str, staged_write: StagedWrite | None) -> None:
        """Make one table's staged write visible to readers."""
        self.tables[name].publish(staged_write)

    def replace(self, tables: Tables) -> None:
        """Overwrite the given tables, publishing them in the given order once all are staged."""
        for name, staged_write in self._drafts(tables).items():
            self.publish(name, staged_write)

    def replace_checked(self, tables: Tables) -> None:
        """Overwrite all four tables, parents first, unless staged data violates a constraint."""
        staged_writes = self._drafts({name: tables[name] for name in self.tables})
        validate_constraints(
            {
                name: self.tables[name].read_draft(staged_writes[name])
                for name in staged_writes
            }
        )
        for name, staged_write in staged_writes.items():
            self.publish(name, staged_write)

    def _drafts(self, tables: Tables) -> dict[str, StagedWrite]:
        write_tasks = [
            partial(self.tables[name].draft_replace, df) for name, df in tables.items()
        ]
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )
