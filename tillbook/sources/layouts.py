"""Tables bucketed by a key column, as a substitute for an index on that column."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.model import ForeignKey, Table, build_table_schema

ROWS_PER_BUCKET = 5_000_000
MIN_BUCKETS = 8


class BucketedTable:
    """A table hash-bucketed by one column.

    A point lookup reads a single bucket. Tables with the same bucket column and bucket count can be
    grouped and joined on that column without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, column: str, n_buckets: int
    ):
        self.spark = spark
        self.path = path
        self.table = table
        self.column = column
        self.n_buckets = n_buckets
        self.name = (
            f"{table.name}_by_{column}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        )

    @classmethod
    def for_foreign_key(
        cls, spark: SparkSession, root: str, foreign_key: ForeignKey, n_buckets: int
    ) -> tuple["BucketedTable", "BucketedTable"]:
        """Return the parent and child tables of a foreign key, co-bucketed on the join key."""
        column = foreign_key.column
        parent, child = (
            cls(spark, f"{root}/{table.name}_by_{column}", table, column, n_buckets)
            for table in (foreign_key.parent, foreign_key.child)
        )
        return parent, child

    def write(self, df: DataFrame) -> None:
        """Write the table. Most buckets get one file; Spark splits oversized buckets."""
        (
            df.withColumn("bucket", F.pmod(F.hash(self.column), F.lit(self.n_buckets)))
            .hint("rebalance", "bucket")
            .select(self.table.columns)
            .write.bucketBy(self.n_buckets, self.column)
            .sortBy(self.column)
            .saveAsTable(self.name, format="parquet", path=self.path)
        )

    def read(self) -> DataFrame:
        """Read the bucketed table, registering it in the session catalog if needed."""
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({build_table_schema(self.table).toDDL()})
                USING parquet CLUSTERED BY ({self.column}) SORTED BY ({self.column})
                INTO {self.n_buckets} BUCKETS LOCATION :path""",
            args={"path": self.path},
        )
        return self.spark.table(self.name)

    def lookup(self, value: int) -> DataFrame:
        """Return the rows whose bucket column equals ``value``."""
        return self.read().filter(F.col(self.column) == value)


def compute_num_buckets(df: DataFrame) -> int:
    """Compute a bucket count, from the row count alone, that sizes each bucket for one task."""
    return max(MIN_BUCKETS, df.count() // ROWS_PER_BUCKET)
