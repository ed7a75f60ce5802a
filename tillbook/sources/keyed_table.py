"""A partitioned, copy-on-write Parquet table whose upserts rewrite only the affected partitions.

Rewritten partitions are written to a new revision, which is then published (see ``revisions``).
Each partition is read from the latest revision that contains it, so reads need no merge step.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.merge import upsert
from tillbook.scratch import materialize
from tillbook.session import get_shuffle_partitions
from tillbook.sources import files
from tillbook.sources.revisions import RevisionStore

KEYS_PER_RANGE = 4_000_000
# Modulus for range and hash partitioning, so that sparse keys cannot create unbounded partitions.
N_HASH_PARTITIONS = 4096


class Partitioning(NamedTuple):
    """Partition spec with one ``name=value`` directory per value of ``sql``.

    ``sql`` is a date or integer expression over ``columns``.
    """

    name: str
    sql: str
    columns: tuple[str, ...]


SINGLE_PARTITION = Partitioning("part", "0", ())


def partition_by_date(column: str) -> Partitioning:
    """Partition by a date column."""
    return Partitioning(column, column, (column,))


def partition_by_key_range(
    column: str, keys_per_range: int = KEYS_PER_RANGE
) -> Partitioning:
    """Partition by ID range. New IDs are the highest, so they affect only the last one or two."""
    sql = f"pmod({column} DIV {keys_per_range}, {N_HASH_PARTITIONS})"
    return Partitioning(f"{column}_by_{keys_per_range}", sql, (column,))


def partition_by_hash(column: str) -> Partitioning:
    """Partition by hash. Intended for columns with few distinct values per upsert."""
    return Partitioning(
        f"{column}_hash", f"pmod(hash({column}), {N_HASH_PARTITIONS})", (column,)
    )


class StagedWrite(NamedTuple):
    """An unpublished revision containing either the full table or a subset of its partitions."""

    folder: str
    whole: bool


class KeyedTable:
    """A table with one row per key. Rows within each file are sorted by the key columns in order.

    Until the first write, reads return ``start``, whose underlying files are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        partitioning: Partitioning = SINGLE_PARTITION,
        start: DataFrame | None = None,
    ):
        self.spark = spark
        self.revisions = RevisionStore(spark, root)
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        self.keys = list(keys)
        self.partitioning = partitioning
        self.start = start

    def exists(self) -> bool:
        """Return whether the table has a published revision."""
        return self.revisions.latest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame."""
        if self.start is not None and not self.exists():
            return self.start
        return self._scan(self.partitions().values())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``, which is evaluated multiple times.

        Prunes partitions where possible and filters the scan to the requested key range.
        """
        df = self.read()
        if self.exists():
            leading_key = F.col(self.keys[0])
            can_prune = set(self.partitioning.columns) <= set(self.keys)
            partition_names = (
                F.collect_set(self._folder_name()) if can_prune else F.lit(None)
            )
            min_key, max_key, partition_names = keys_df.agg(
                F.min(leading_key), F.max(leading_key), partition_names
            ).first()
            df = (self._read_only(partition_names) if can_prune else df).filter(
                leading_key.between(min_key, max_key)
            )
        return df.join(keys_df.select(self.keys), self.keys, "left_semi").select(
            self.schema.names
        )

    def upsert(self, updates: DataFrame) -> None:
        """Insert or update rows, one per key. Repeating the same upsert writes nothing."""
        self.publish(self.draft_upsert(updates))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.publish(self.draft_replace(rows))

    def create(self) -> None:
        """Create the table with its initial contents if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def draft_upsert(self, updates: DataFrame) -> StagedWrite | None:
        """Stage a rewrite of the partitions affected by ``updates``, or return None if none are."""
        updates = materialize(updates.to(self.schema))
        if not self.exists():
            return self.draft_replace(upsert(self.read(), updates, self.keys))
        combined_df = updates.union(self.read_matching(updates))
        changed_df = (
            combined_df.groupBy(self.schema.names)
            .agg(F.count("*").alias("_n"))
            .filter("_n = 1")
        )
        affected_partitions = changed_df.agg(
            F.collect_set(self._folder_name())
        ).first()[0]
        if not affected_partitions:
            return None
        merged_df = upsert(self._read_only(affected_partitions), updates, self.keys)
        draft_path = self._write(
            merged_df.filter(
                F.array_contains(F.lit(affected_partitions), self._folder_name())
            )
        )
        # An emptied partition needs an empty directory as a tombstone for its previous version.
        for name in affected_partitions:
            files.make_folder(self.spark, f"{draft_path}/{name}")
        return StagedWrite(draft_path, whole=False)

    def draft_replace(self, rows: DataFrame) -> StagedWrite:
        """Stage a full overwrite of the table with ``rows``."""
        return StagedWrite(self._write(rows), whole=True)

    def read_draft(self, staged_write: StagedWrite) -> DataFrame:
        """Read a staged write so that it can be validated before publishing."""
        return self._scan(self._partitions_in([staged_write.folder]).values())

    def publish(self, staged_write: StagedWrite | None) -> None:
        """Atomically make all partitions of a staged write visible to readers."""
        if staged_write:
            self.revisions.publish(*staged_write)

    def partitions(self) -> dict[str, str]:
        """Map each partition's directory name to its current path."""
        return self._partitions_in(self.revisions.current())

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need. Cleanup is left to the caller."""
        live_paths = set(self.partitions().values())
        stale_paths = self.revisions.superseded()
        for index, revision in enumerate(self.revisions.current()):
            partition_paths = self._partitions_in([revision]).values()
            is_superseded = index > 0 and live_paths.isdisjoint(partition_paths)
            stale_paths += (
                [revision]
                if is_superseded
                else [path for path in partition_paths if path not in live_paths]
            )
        return stale_paths

    def _partitions_in(self, revisions: Iterable[str]) -> dict[str, str]:
        partition_paths = {
            name: f"{revision}/{name}"
            for revision in revisions
            for name in files.list_names(self.spark, revision)
            if not name.startswith(("_", "."))
        }
        column = self.partitioning.name
        if any(not name.startswith(f"{column}=") for name in partition_paths):
            raise ValueError(f"{self.revisions.root} is not partitioned by {column}")
        return partition_paths

    def _folder_name(self) -> Column:
        name, sql, _ = self.partitioning
        return F.expr(
            f"'{name}=' || coalesce(string({sql}), '__HIVE_DEFAULT_PARTITION__')"
        )

    def _read_only(self, partition_names: Iterable[str]) -> DataFrame:
        current_paths = self.partitions()
        return self._scan(
            current_paths[name] for name in partition_names if name in current_paths
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.revisions.root
        )
        return reader.parquet(*paths).select(self.schema.names)

    def _write(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new unpublished revision and return its path.

        Range partitioning gives most partitions one file and splits large ones across tasks.
        """
        name, sql, _ = self.partitioning
        # Column metadata is written only when set on an alias; the optimizer drops it otherwise.
        columns_with_metadata = [
            F.col(f.name).alias(f.name, metadata=f.metadata) for f in self.schema
        ]
        draft_path = self.revisions.draft()
        (
            rows.to(self.schema)
            .select(columns_with_metadata)
            .withColumn(name, F.expr(sql))
            .repartitionByRange(get_shuffle_partitions(self.spark), name, *self.keys)
            .sortWithinPartitions(name, *self.keys)
            .write.partitionBy(name)
            .parquet(draft_path)
        )
        return draft_path
