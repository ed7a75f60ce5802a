"""Values lost during normalization when items move between sales and products."""

import random

from tests.rows import make_extract_df, line, collect_sorted
from tillbook.model import LOADED_COLUMNS
from tillbook.operators import reconcile
from tillbook.operators.conform import get_valid_rows
from tillbook.operators.normalize import denormalize, normalize


def test_lost_value_counts_match_full_round_trip_comparison(spark):
    rng = random.Random(1)
    choices = {
        "item_id": range(1, 40),
        "sale_id": range(1, 9),
        "customer_id": range(1, 5),
        "product_id": range(1, 5),
        "quantity": [1, 2],
        "channel": [None, "web", "app"],
        "country": [None, "DE", "FR"],
        "brand": [None, "north", "south"],
    }
    lines = [
        line(**{name: rng.choice(values) for name, values in choices.items()})
        for _ in range(90)
    ]
    valid_df = get_valid_rows(make_extract_df(spark, *lines, *lines[:20]))
    source_rows = valid_df.collect()
    rebuilt_by_item_id = {
        row.item_id: row for row in denormalize(normalize(valid_df)).collect()
    }
    assert collect_sorted(reconcile.count_lost_values(valid_df)) == sorted(
        (
            name,
            110,
            sum(
                row[name] != rebuilt_by_item_id[row.item_id][name]
                for row in source_rows
            ),
        )
        for name in LOADED_COLUMNS
    )


def test_item_join_excludes_parent_table_columns(spark, monkeypatch):
    original_lookup = reconcile.salted_lookup
    schemas = []

    def lookup_spy(left_df, right_df, *keys, **kwargs):
        schemas.append(left_df.schema.simpleString() + right_df.schema.simpleString())
        return original_lookup(left_df, right_df, *keys, **kwargs)

    monkeypatch.setattr(reconcile, "salted_lookup", lookup_spy)
    reconcile.count_lost_values(get_valid_rows(make_extract_df(spark, line())))
    (join_schema,) = schemas
    assert not any(name in join_schema for name in ("channel", "email", "product_name"))
