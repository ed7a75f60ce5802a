"""Jobs that profile the flat extract: schema, missing values, keys and functional dependencies."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import SOURCE_COLUMNS
from tillbook.operators import dependencies, normal_form, profile
from tillbook.operators.conform import (
    filter_dated_rows,
    replace_markers_with_null,
    cast_columns,
)
from tillbook.queries.common import resolve_output_dir
from tillbook.scratch import materialize, write_and_read
from tillbook.sources import dataset

ROW_KEY_CANDIDATES = (("sale_id",), ("item_id",), ("sale_id", "product_id"))
ENTITY_KEY_CANDIDATES = (
    "item_id",
    "sale_id",
    "customer_id",
    "product_id",
    "channel_campaigns",
)
COMPOSITE_KEY_PARTS = (
    "channel",
    "customer_id",
    "item_id",
    "product_id",
    "sale_date",
    "sale_id",
    "unit_price",
)


def _read_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract's raw source columns, replacing missing-value markers with null."""
    return replace_markers_with_null(
        dataset.extract(spark, data_dir).selectExpr(*SOURCE_COLUMNS)
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's row and column counts."""
    return profile.shape(_read_source_fields(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the extract's first ``n`` rows in file order."""
    return profile.get_first_rows(
        replace_markers_with_null(dataset.extract(spark, data_dir).drop("arrived_at")),
        n,
    )


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    return profile.get_column_info(_read_source_fields(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact distinct count, to tell identifiers from categorical columns."""
    return profile.profile_cardinality(_read_source_fields(spark, data_dir))


def cardinality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the columns that are over 90% distinct ('high') or under 10% ('low')."""
    banded_df = column_cardinality(spark, data_dir).filter("band IS NOT NULL")
    return banded_df.select("column_name", "pct", "band")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values, ranked by missing count."""
    return profile.profile_missing_values(
        dataset.extract(spark, data_dir).selectExpr(*SOURCE_COLUMNS)
    )


def missing_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's daily missing rate with the preceding week to detect broken feeds."""
    return profile.compute_missing_rate_drift(
        filter_dated_rows(_read_source_fields(spark, data_dir)), "sale_day"
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that have exactly one distinct value."""
    classified_df = profile.classify_columns(_read_source_fields(spark, data_dir))
    return classified_df.filter("verdict = 'constant'").select("column_name")


def price_equality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a line item's original price equals its catalog price."""
    return profile.compute_equality_rate(
        _read_source_fields(spark, data_dir), "original_price", "catalog_price"
    )


def sale_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the extract's grain by testing sale, item and (sale, product) as unique keys."""
    return profile.profile_key_uniqueness(
        _read_source_fields(spark, data_dir), ROW_KEY_CANDIDATES
    )


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers, products, sales and line items."""
    return profile.count_entities(_read_source_fields(spark, data_dir)).select(
        "entity", "n_keys"
    )


def redundancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each entity is repeated and how many cells normalization saves."""
    return profile.measure_redundancy(_read_source_fields(spark, data_dir))


def channel_campaign_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of sales channel and campaign."""
    pairs_df = _read_source_fields(spark, data_dir).select(
        "channel", "channel_campaigns"
    )
    return profile.count_value_combinations(pairs_df).selectExpr(
        *pairs_df.columns, "n_rows", "int(place) AS place"
    )


def product_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose ID doesn't functionally determine their name or category."""
    count_aliases = {
        "product_name": "n_names",
        "category": "n_categories",
        "brand": "n_brands",
        "color": "n_colors",
        "size": "n_sizes",
    }
    return dependencies.find_dependency_violations(
        _read_source_fields(spark, data_dir),
        "product_id",
        count_aliases,
        tested=["product_name", "category"],
    )


def customer_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose ID doesn't functionally determine their email or country."""
    count_aliases = {
        "email": "n_emails",
        "country": "n_countries",
        "age_range": "n_age_ranges",
    }
    return dependencies.find_dependency_violations(
        _read_source_fields(spark, data_dir),
        "customer_id",
        count_aliases,
        tested=["email", "country"],
    )


def dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns each candidate entity key determines, and for what fraction of its values."""
    violation_counts_df = dependencies.count_dependency_violations(
        _read_source_fields(spark, data_dir), ENTITY_KEY_CANDIDATES
    )
    return violation_counts_df.selectExpr(
        "*",
        "n_violating = 0 AS holds",
        "1 - try_divide(n_violating, n_groups) AS strength",
    )


def minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate composite keys: minimal column combinations that are nearly unique."""
    return dependencies.find_minimal_keys(
        cast_columns(dataset.extract(spark, data_dir).select(*COMPOSITE_KEY_PARTS))
    )


def propose_normal_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose 3NF tables, keys and foreign keys, and write the supporting dependency strengths."""
    typed_df = cast_columns(
        dataset.extract(spark, data_dir).selectExpr(*SOURCE_COLUMNS)
    )
    distinct_counts_df = materialize(profile.compute_distinct_counts(typed_df))
    strengths_df = write_and_read(
        normal_form.compute_dependency_strengths(typed_df, distinct_counts_df),
        f"{resolve_output_dir(spark, output_dir)}/dependencies",
    )
    return normal_form.propose_tables(typed_df.schema, distinct_counts_df, strengths_df)
