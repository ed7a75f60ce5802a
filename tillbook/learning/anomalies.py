"""Anomaly scoring for line items, so that outliers can be reviewed before a load.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Each feature is
binned, and rarer bins have higher surprisal. The histograms have only a few hundred rows regardless
of data volume, and every score can be attributed to a feature.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.values import parse_percent
from tillbook.operators.consistency import compute_median_prices
from tillbook.operators.frames import lookup
from tillbook.scratch import materialize

# Features are scaled so that typical values are near 0 and each step of deviation adds about 1.
ANOMALY_FEATURES = {
    "quantity": "quantity",
    "price_for_product": "2 * log2(IF(unit_price <= 0, 0.001, unit_price) / median_price)",
    "discount_depth": "10 * try_divide(discount_applied, original_price)",
    "stated_discount": "(percent - 100 * try_divide(discount_applied, original_price)) / 2",
    "billed_total": "10 * try_divide(item_total - quantity * unit_price, abs(unit_price))",
}
_MISSING_BIN = 1000
_LINE_COLUMNS = (
    "line_no",
    "item_id",
    "product_id",
    "quantity",
    "unit_price",
    "item_total",
)


def score_lines(df: DataFrame) -> DataFrame:
    """Return each line item's anomaly ``score`` in bits and top contributing feature as ``reason``.

    Each feature contributes log2(largest bin count / count of the row's bin), so a row in the most
    frequent bin of every feature scores 0 and has a null reason.
    """
    with_median_df = lookup(df, materialize(compute_median_prices(df)), ["product_id"])
    binned_df = materialize(
        with_median_df.withColumn("percent", parse_percent("discount_percent")).select(
            *_LINE_COLUMNS,
            *(_bin(sql).alias(f"{name}_bin") for name, sql in ANOMALY_FEATURES.items()),
        )
    )
    surprisals = _fit_surprisal_exprs(binned_df)
    contributions = [
        F.struct(bits.alias("bits"), F.lit(name).alias("trait"))
        for name, bits in surprisals.items()
    ]
    top_contribution = F.greatest(*contributions)
    return binned_df.select(
        *_LINE_COLUMNS,
        F.round(sum(surprisals.values()), 2).alias("score"),
        F.when(top_contribution["bits"] > 0, top_contribution["trait"]).alias("reason"),
    )


def _bin(feature_sql: str) -> Column:
    """Assign a feature to a signed log2-scale bin. Nulls go to a separate bin."""
    value = f"double({feature_sql})"
    log_magnitude = f"floor(least(log2(1 + abs({value})), 64))"
    return F.expr(f"coalesce(int(signum({value}) * {log_magnitude}), {_MISSING_BIN})")


def _fit_surprisal_exprs(binned_df: DataFrame) -> dict[str, Column]:
    """Fit the histograms and return, per feature, an expression mapping bin to surprisal in bits."""
    max_count = F.max("count").over(Window.partitionBy("trait"))
    histograms = (
        binned_df.unpivot(
            [], [f"{name}_bin" for name in ANOMALY_FEATURES], "trait", "bin"
        )
        .groupBy("trait", "bin")
        .count()
        .select("trait", "bin", F.log2(max_count / F.col("count")).alias("bits"))
        .collect()
    )

    def build_surprisal_expr(bin_col: str) -> Column:
        entries = ", ".join(
            f"{row.bin}, {row.bits}D" for row in histograms if row.trait == bin_col
        )
        return F.expr(f"CAST(map({entries}) AS MAP<INT, DOUBLE>)[{bin_col}]")

    return {name: build_surprisal_expr(f"{name}_bin") for name in ANOMALY_FEATURES}
