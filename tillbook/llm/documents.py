"""Helpers for the corpus schema shared by all operators: an integer ``doc_id`` and a ``text``.

Operators select the columns they need up front, so extra columns may have any name. Rows with a
null id cannot be referenced and are dropped. Null text is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_with_id(
    df: DataFrame, *columns: str | Column, key: str = "doc_id"
) -> DataFrame:
    """Drop rows with a null id, then select the id (cast to long) and the given columns."""
    return df.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias(key), *columns
    )


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text encoded as UTF-8 bytes."""
    return select_with_id(docs, to_utf8_bytes())


def filter_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_id`` in ``ids_df``."""
    row_number_col = unique_column_name(docs, "place")
    return (
        docs.join(ids_df.select("doc_id"), "doc_id", "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        .filter(F.col(row_number_col) == 1)
        .select(*quoted_columns(docs))
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that special characters in names are safe."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
