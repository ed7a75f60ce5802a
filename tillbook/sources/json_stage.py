"""Staging area between the extract and load steps, storing each day as JSON Lines."""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from tillbook.days import as_day
from tillbook.model import ID_TYPE, SOURCE_COLUMNS, build_source_fields
from tillbook.operators.conform import cast_and_flag_invalid
from tillbook.sources import files
from tillbook.sources.extract import Cut, Extract
from tillbook.sources.revisions import RevisionStore

# signup_date is staged as a raw string so that unparseable values can be inspected in the stage.
_STRING_COLUMNS = ("signup_date",)
STAGE_SCHEMA = StructType(
    [
        StructField("line_no", ID_TYPE),
        *build_source_fields(as_text=_STRING_COLUMNS),
        StructField("is_bad", BooleanType()),
    ]
)
_COUNTS_FILE = "_counts.json"


class JsonStage:
    """Staged rows for one day. Staging the same day again replaces them."""

    def __init__(self, spark: SparkSession, root: str, day: str | date):
        self.spark = spark
        self.day = as_day(day)
        self.revisions = RevisionStore(spark, f"{root}/{self.day}")

    def write(self, extract: Extract) -> None:
        """Stage the day's rows, including invalid ones, and the counts the load step needs."""
        draft_path = self.revisions.draft()

        def stage_rows(df: DataFrame) -> DataFrame:
            columns_to_cast = [
                name for name in SOURCE_COLUMNS if name not in _STRING_COLUMNS
            ]
            cast_and_flag_invalid(df, columns_to_cast).selectExpr(
                *STAGE_SCHEMA.names
            ).write.json(draft_path)
            return self._rows_in(draft_path)

        day_slice = extract.cut([self.day], stage_rows)
        counts = {
            "rows_read": day_slice.rows_read,
            "unreadable_dates": day_slice.unreadable_dates,
        }
        files.write_json(self.spark, f"{draft_path}/{_COUNTS_FILE}", counts)
        self.revisions.publish(draft_path, whole=True)

    def read(self) -> Cut:
        """Read the day's latest staged revision. Raise if the day was never staged."""
        revision_path = self._folder()
        counts = files.read_json(self.spark, f"{revision_path}/{_COUNTS_FILE}")
        return Cut([self.day], self._rows_in(revision_path), **counts)

    @contextmanager
    def kept_until_loaded(
        self, location: str, compute_metrics: Callable[[], dict]
    ) -> Iterator[dict]:
        """Yield metrics computed before the first attempt to load the day into ``location``.

        The metrics are persisted in the stage until the block exits successfully. A retry therefore
        gets the same values, even in another process or after a failed attempt modified tables.
        """
        digest = hashlib.sha256(location.encode()).hexdigest()[:16]
        metrics_store = RevisionStore(self.spark, f"{self._folder()}/_loads/{digest}")
        metrics_path = metrics_store.latest()
        if not (
            metrics_path and files.exists(self.spark, f"{metrics_path}/{_COUNTS_FILE}")
        ):
            files.write_json(
                self.spark,
                f"{(metrics_path := metrics_store.draft())}/{_COUNTS_FILE}",
                compute_metrics(),
            )
            metrics_store.publish(metrics_path, whole=True)
        yield files.read_json(self.spark, f"{metrics_path}/{_COUNTS_FILE}")
        metrics_store.publish(metrics_store.draft(), whole=True)

    def _folder(self) -> str:
        if not (revision_path := self.revisions.latest()):
            raise FileNotFoundError(f"nothing is staged in {self.revisions.root}")
        return revision_path

    def _rows_in(self, path: str) -> DataFrame:
        return self.spark.read.schema(STAGE_SCHEMA).json(path, mode="FAILFAST")
