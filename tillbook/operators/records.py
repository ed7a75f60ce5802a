"""Parse the raw lines of delivered CSV files into records, using each file's own header.

Lines have a ``file_name``, a ``line_no`` that orders them within the file, and a ``line_text``. A
file's first line is its header and every other non-empty line is a record. A record with more
fields than its header is malformed; one with fewer is short, and its missing fields are null.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import percent_of
from tillbook.functions.csv_text import (
    count_fields_sql,
    has_unbalanced_quotes_sql,
    split_fields_sql,
)
from tillbook.functions.values import TEXT_TYPES, infer_narrowest_type
from tillbook.model import SOURCE_COLUMNS
from tillbook.operators.conform import replace_markers_with_null
from tillbook.operators.frames import lookup
from tillbook.operators.profile import classify_cardinality
from tillbook.operators.ranking import with_running_totals
from tillbook.scratch import materialize

_SOURCE_COLUMNS_SQL = "array(" + ", ".join(f"'{name}'" for name in SOURCE_COLUMNS) + ")"
_LINES_PER_BLOCK = 100_000


class ParsedCsvFiles:
    """The lines of delivered CSV files, split into fields and mapped to each file's header."""

    def __init__(self, lines_df: DataFrame):
        self.headers = materialize(extract_headers(lines_df))
        layouts_df = self.headers.selectExpr(
            "file_name",
            "header_line_no",
            "size(names) AS n_columns",
            f"transform({_SOURCE_COLUMNS_SQL}, name -> int(array_position(names, name)) - 1) AS places",
        )
        joined_df = lookup(lines_df, layouts_df, ["file_name"], "inner")
        self._lines = joined_df.filter("line_no <> header_line_no")

    def all_records(self) -> DataFrame:
        """Return every record with its ``line_text``, ``malformed`` flag and raw source fields."""
        field_exprs = {
            name: f"get(fields, places[{i}])" for i, name in enumerate(SOURCE_COLUMNS)
        }
        return (
            self._split(malformed="size(fields) > n_columns", **field_exprs)
            .filter("line_text <> ''")
            .selectExpr(
                "line_no", "file_name", "line_text", "malformed", *SOURCE_COLUMNS
            )
        )

    def well_formed(self) -> DataFrame:
        """Return the records that are not malformed, with their raw source fields."""
        return self.all_records().filter("NOT malformed").drop("line_text", "malformed")

    def scan(self) -> DataFrame:
        """Return the well-formed records with null markers replaced by null."""
        return replace_markers_with_null(self.well_formed())

    def malformed(self) -> DataFrame:
        """Return the malformed records, unparsed."""
        return self._sized().filter("n_fields > n_columns")

    def file_shapes(self) -> DataFrame:
        """Return each file's missing and extra columns, and its record counts by category."""
        conditions = {
            "n_records": "line_text <> ''",
            "n_short": "line_text <> '' AND n_fields < n_columns",
            "n_malformed": "n_fields > n_columns",
            "n_empty": "line_text = ''",
        }
        counts_df = (
            self._sized()
            .groupBy("file_name")
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in conditions.items()
                )
            )
        )
        return self.headers.join(counts_df, "file_name", "left").selectExpr(
            "file_name",
            "size(names) AS n_columns",
            f"array_join(sort_array(array_except({_SOURCE_COLUMNS_SQL}, names)), ',') AS absent_columns",
            f"array_join(sort_array(array_except(names, {_SOURCE_COLUMNS_SQL})), ',') AS extra_columns",
            *(f"coalesce({name}, 0) AS {name}" for name in conditions),
        )

    def inferred_types(self) -> DataFrame:
        """Infer the narrowest type that fits all values, per file and column."""
        stats_df = (
            self._cells()
            .select(
                "file_name", "place", infer_narrowest_type("value").alias("type_no")
            )
            .groupBy("file_name", "place")
            .agg(
                F.expr("max(type_no) AS type_no"),
                F.expr("count_if(type_no > 0) AS non_null"),
            )
        )
        return self._per_column(stats_df)

    def column_profiles(self) -> DataFrame:
        """Return the inferred type, missing count and exact cardinality per file and column.

        Equal values are aggregated before the shuffle, so type inference runs once per value.
        """
        stats_df = (
            self._cells()
            .groupBy("file_name", "place", "value")
            .count()
            .withColumn("type_no", infer_narrowest_type("value"))
            .groupBy("file_name", "place")
            .agg(
                F.expr("max(type_no) AS type_no"),
                F.expr("sum(count) AS n_cells"),
                F.expr("sum(IF(type_no > 0, count, 0)) AS non_null"),
                F.expr("count_if(type_no > 0) AS n_distinct"),
            )
        )
        # Every record has a first field, so a file's maximum cell count equals its record count.
        n_rows = F.max("n_cells").over(Window.partitionBy("file_name"))
        return (
            self._per_column(stats_df)
            .withColumn("n_rows", n_rows)
            .withColumn("n_missing", F.expr("n_rows - non_null"))
            .select(
                *("file_name", "column_position", "column_name", "inferred_type"),
                *("n_rows", "n_missing", "n_distinct"),
                percent_of("n_missing", "n_rows").alias("missing_pct"),
                percent_of("n_distinct", "n_rows").alias("distinct_pct"),
                classify_cardinality().alias("band"),
                F.expr("n_distinct = 1 AS is_constant"),
            )
        )

    def first_records(self, n: int = 5) -> DataFrame:
        """Return each file's first ``n`` records, with their ``record_no`` and ``fields``."""
        file_window = Window.partitionBy("file_name").orderBy("line_no")
        return (
            self._lines.filter("line_text <> ''")
            .withColumn("record_no", F.row_number().over(file_window))
            .filter(F.col("record_no") <= n)
            .selectExpr(
                "file_name", "record_no", f"{split_fields_sql('line_text')} AS fields"
            )
        )

    def _cells(self) -> DataFrame:
        """Explode well-formed records to one row per ``value``, with 0-based position ``place``."""
        is_well_formed = "line_text <> '' AND size(fields) <= n_columns"
        records_df = self._split(values=f"IF({is_well_formed}, fields, NULL)")
        return records_df.select(
            "file_name", F.posexplode("values").alias("place", "value")
        )

    def _per_column(self, stats_df: DataFrame) -> DataFrame:
        """Join each header column to its type and metrics in ``stats_df``; metrics default to 0."""
        metric_cols = stats_df.drop("file_name", "place", "type_no").columns
        columns_df = self.headers.select(
            "file_name", F.posexplode("names").alias("place", "name")
        )
        return (
            columns_df.join(stats_df, ["file_name", "place"], "left")
            .fillna(0, ["type_no", *metric_cols])
            .select(
                "file_name",
                F.expr("place + 1 AS column_position"),
                F.col("name").alias("column_name"),
                F.get(F.lit(list(TEXT_TYPES)), "type_no").alias("inferred_type"),
                *metric_cols,
            )
        )

    def _sized(self) -> DataFrame:
        n_fields_sql = f"{count_fields_sql('line_text')} AS n_fields"
        return self._lines.selectExpr(
            "file_name", "line_no", "line_text", n_fields_sql, "n_columns"
        )

    def _split(self, **column_exprs: str) -> DataFrame:
        """Return the non-header lines with extra columns defined as SQL over their ``fields``.

        The columns come from a generator expression, so each line is split once. Plain columns
        would be inlined into pushed-down filters, splitting the line again for every field, and
        would produce a generated method too large for the JVM to compile.
        """
        struct_args = ", ".join(
            f"'{name}', {sql}" for name, sql in column_exprs.items()
        )
        split_sql = f"array({split_fields_sql('line_text')})"
        return self._lines.selectExpr(
            "*",
            f"inline(transform({split_sql}, fields -> named_struct({struct_args})))",
        )


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line number and the column ``names`` on that line.

    The line numbers are computed without the line text, then materialized so that Spark knows they
    are small enough to broadcast.
    """
    first_lines_df = materialize(
        lines_df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    return lines_df.join(
        first_lines_df, ["file_name", "line_no"], "left_semi"
    ).selectExpr(
        "file_name",
        "line_no AS header_line_no",
        f"{split_fields_sql('line_text')} AS names",
    )


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each record with multiline quoted fields into one line. An unclosed quote is an error.

    A line starts a new record if an even number of quotes precedes it in its file.
    """
    blocks_df = lines_df.withColumn("block", F.expr(f"line_no DIV {_LINES_PER_BLOCK}"))
    quote_parity_df = blocks_df.withColumn(
        "n", F.expr(f"int({has_unbalanced_quotes_sql('line_text')})")
    )
    unclosed_error_sql = "raise_error('a quote never closes in ' || file_name)"
    record_starts_df = with_running_totals(
        quote_parity_df, ["file_name"], ["line_no"]
    ).selectExpr(
        *lines_df.columns,
        f"line_no DIV {_LINES_PER_BLOCK} AS block",
        f"IF(n_total % 2 = 1, {unclosed_error_sql}, 1 - n_before % 2) AS n",
    )
    merged_text_sql = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
    return (
        with_running_totals(materialize(record_starts_df), ["file_name"], ["line_no"])
        .groupBy("file_name", F.expr("n_before + n"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.expr(merged_text_sql).alias("line_text"),
        )
        .select(lines_df.columns)
    )
