"""Propose a third normal form (3NF) schema from a flat table's functional dependencies.

Dependencies in real extracts are only approximate: customers move and prices change. A dependency
is accepted when it holds for most tested groups, after correcting for chance. Spark scores every
column pair; the schema is then derived on the driver from that summary of one row per pair.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import FractionalType, IntegralType, StructType

from tillbook.operators.dependencies import count_dependency_violations
from tillbook.operators.profile import HIGH_CARDINALITY_PCT

MIN_STRENGTH = 0.8
MIN_TESTED_GROUPS = 3
# Minimum fraction of rows in which a key must be non-null.
MIN_KEY_COVERAGE = 0.9
# Determinants whose strengths are within this tolerance are treated as tied.
STRENGTH_TOLERANCE = 0.05
SURROGATE_KEY = "row_id"

PROPOSAL_SCHEMA = "table_name string, column_name string, role string, parent_table string, strength double"

DependencyStrengths = Mapping[tuple[str, str], float]


def compute_dependency_strengths(df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Compute the functional dependency ``strength`` for every ordered pair of columns.

    ``counts_df`` is the output of ``compute_distinct_counts``. A strength of 1 means no group has a
    violation, and 0 means groups agree no more than random rows would. It is null when too few
    groups were tested or the dependent has only one value.
    """
    match_chances_df = counts_df.selectExpr("column_name AS dependent", "match_chance")
    strength_sql = f"""IF(n_tested >= {MIN_TESTED_GROUPS} AND match_chance < 1,
                      greatest(0, 1 - n_violating / n_tested / (1 - match_chance)), NULL)"""
    return (
        count_dependency_violations(df, df.columns, count_tested=True)
        .join(match_chances_df, "dependent")
        .selectExpr(
            "determinant", "dependent", "n_tested", f"{strength_sql} AS strength"
        )
    )


def propose_tables(
    schema: StructType,
    counts_df: DataFrame,
    strengths_df: DataFrame,
    min_strength: float = MIN_STRENGTH,
) -> DataFrame:
    """Assign every column to a proposed table, named after that table's key.

    A column goes to the lowest-cardinality key that determines it, which removes transitive
    dependencies; if it is itself a key, it becomes a foreign key there. Columns with no determinant
    stay in the row-level table, keyed by a nearly unique column or else a surrogate key. ``role``
    is 'primary_key', 'foreign_key', 'attribute', or 'constant' for a column with at most one value,
    which cannot be attributed to any key.
    """
    column_stats = {row.column_name: row for row in counts_df.collect()}
    strengths = {
        (row.determinant, row.dependent): row.strength
        for row in strengths_df.filter(f"strength >= {min_strength}").collect()
    }
    keys = _find_candidate_keys(schema, column_stats, strengths)
    unique_keys = [key for key in keys if _is_nearly_unique(column_stats[key])]
    row_key = unique_keys[0] if unique_keys else SURROGATE_KEY
    non_unique_keys = [key for key in keys if key not in unique_keys]
    determinants_by_column = {
        name: _find_determinants(name, non_unique_keys, column_stats, strengths)
        for name in schema.names
        if name != row_key
    }
    entity_keys = {
        key
        for determinants in determinants_by_column.values()
        for key in _select_best_determinants(determinants)
    }
    table_key_by_column = {
        name: min(
            (key for key in determinants if key in entity_keys),
            key=lambda key: column_stats[key].n_distinct,
            default=row_key,
        )
        for name, determinants in determinants_by_column.items()
    }
    table_keys = {row_key, *table_key_by_column.values()}

    proposal = [
        (f"by_{key}", key, "primary_key", None, None) for key in sorted(table_keys)
    ]
    for name, table_key in table_key_by_column.items():
        parent_table = f"by_{name}" if name in table_keys else None
        non_key_role = "attribute" if column_stats[name].n_distinct > 1 else "constant"
        role = "foreign_key" if parent_table else non_key_role
        proposal.append(
            (
                f"by_{table_key}",
                name,
                role,
                parent_table,
                strengths.get((table_key, name)),
            )
        )
    return counts_df.sparkSession.createDataFrame(proposal, PROPOSAL_SCHEMA)


def _is_nearly_unique(stats: Row) -> bool:
    return 100 * stats.n_distinct > HIGH_CARDINALITY_PCT * stats.n_rows


def _find_candidate_keys(
    schema: StructType, column_stats: Mapping[str, Row], strengths: DependencyStrengths
) -> list[str]:
    """Return candidate key columns, best first, excluding constant, fractional and sparse columns.

    Two columns that determine each other identify the same entity, so only one is kept: the integer
    column, or else the one with more non-null values.
    """

    def key_priority(name: str) -> tuple:
        is_integral = isinstance(schema[name].dataType, IntegralType)
        return is_integral, column_stats[name].non_null, column_stats[name].n_distinct

    keys = []
    for name in sorted(schema.names, key=key_priority, reverse=True):
        stats = column_stats[name]
        if (
            stats.n_distinct > 1
            and stats.non_null >= MIN_KEY_COVERAGE * stats.n_rows
            and not isinstance(schema[name].dataType, FractionalType)
            and not any(
                (key, name) in strengths and (name, key) in strengths for key in keys
            )
        ):
            keys.append(name)
    return keys


def _find_determinants(
    name: str,
    keys: list[str],
    column_stats: Mapping[str, Row],
    strengths: DependencyStrengths,
) -> dict[str, float]:
    """Map each key that determines column ``name`` to its dependency strength.

    A column that is itself a key can only be determined by a higher-cardinality key.
    """
    return {
        key: strengths[key, name]
        for key in keys
        if (key, name) in strengths
        and (
            name not in keys
            or column_stats[key].n_distinct > column_stats[name].n_distinct
        )
    }


def _select_best_determinants(strength_by_key: Mapping[str, float]) -> list[str]:
    """Return the keys within ``STRENGTH_TOLERANCE`` of a column's strongest determinant.

    A key that is not selected for any column does not get its own table.
    """
    return [
        key
        for key in strength_by_key
        if strength_by_key[key] >= max(strength_by_key.values()) - STRENGTH_TOLERANCE
    ]
