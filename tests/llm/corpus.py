"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "size block copies place _place _salt _route pool start length kept keep_id recipe token "
    "anchor content grade score host component_id shard ids findings target draw"
).split()


def prose(seed: int, n_words: int, vocabulary_size: int = 5000) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return " ".join(
        f"w{rng.randrange(vocabulary_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "one",
    "One",
    "one  two\nthree",
    "one two three",
    "one two three ",
    "naïve café ÉCOLE 数据 🙂 a b \x00 é <|endoftext|>",
    "a" * 3000,
    "tick tock " * 700,
    prose(1, 30_000),
    prose(1, 30_000),
    None,
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Build a three-partition documents DataFrame with an extra null-id row and conflicting columns."""
    rows = [
        *zip(range(len(texts)) if ids is None else ids, texts, strict=True),
        (None, "no id"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return with_conflicting_columns(df)


def empty_documents_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "doc_id long, text string, source string")


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``id_col``, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
