"""Outputs that the jobs write to storage in addition to the DataFrames they return."""

import json
from collections import Counter, defaultdict

import pytest

from tests.odd_dataset import write_dataset
from tests.rows import (
    DAY,
    contents,
    make_df,
    in_order,
    line,
    collect_sorted,
    make_tables,
)
from tillbook.model import FOREIGN_KEYS, SALE_ITEM_PRODUCT_FK, TABLES
from tillbook.operators import referential
from tillbook.operators.consistency import correct_totals
from tillbook.operators.constraints import count_constraint_violations
from tillbook.queries import cleaning, entities, integrity
from tillbook.sources import dataset
from tillbook.sources.warehouse import Warehouse


@pytest.fixture
def stored(spark, odd_data):
    return dataset.read_stored_tables(spark, odd_data)


@pytest.fixture
def written(spark, stored, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"), start=stored)


def test_constraint_audit_counts_all_orphan_rows(spark, odd_data, stored):
    expected = {}
    for fk in FOREIGN_KEYS:
        parent_keys = set(collect_sorted(stored[fk.parent.name], fk.column))
        child_keys = collect_sorted(stored[fk.child.name], fk.column)
        expected[f"foreign key {fk.name}"] = sum(
            key not in parent_keys for key in child_keys
        )
    assert (
        dict(integrity.constraint_audit(spark, odd_data).filter("n > 0").collect())
        == expected
    )


def test_delete_restrict_applies_only_unblocked_requests(
    spark, odd_data, stored, written, tmp_path
):
    integrity.delete_restrict(spark, odd_data, str(tmp_path))
    before = contents(stored)
    existing_keys = {(name, row[0]) for name, rows in before.items() for row in rows}
    referenced_keys = {("customers", row[2]) for row in before["sales"]}
    referenced_keys |= {("products", row[2]) for row in before["sale_items"]}
    keys_by_request = defaultdict(set)
    for row in dataset.delete_requests(spark, odd_data).collect():
        keys = {("customers", row.customer_id), ("products", row.product_id)}
        keys_by_request[row.request_id] |= keys & existing_keys
    deleted_keys = set().union(
        *(keys for keys in keys_by_request.values() if not keys & referenced_keys)
    )

    assert deleted_keys
    assert contents(written.read()) == {
        name: [row for row in rows if (name, row[0]) not in deleted_keys]
        for name, rows in before.items()
    }
    blocking_df = spark.read.parquet(str(tmp_path / "blocking_keys"))
    assert collect_sorted(blocking_df, "request_id", "table_name", "key_id") == sorted(
        (request_id, *key)
        for request_id, keys in keys_by_request.items()
        for key in keys & referenced_keys
    )


def test_delete_cascade_removes_sale_items_and_writes_report(
    spark, odd_data, stored, written, tmp_path
):
    integrity.delete_cascade(spark, odd_data, str(tmp_path))
    before = contents(stored)
    after = contents(written.read())
    deleted_sales = set(before["sales"]) - set(after["sales"])
    deleted_items = set(before["sale_items"]) - set(after["sale_items"])
    assert deleted_items == {
        row
        for row in before["sale_items"]
        if row[1] in {sale[0] for sale in deleted_sales}
    }
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "deleted_sales": len(deleted_sales),
        "deleted_sale_items": len(deleted_items),
    }


def test_cascade_delete_rejects_restrict_foreign_key(stored):
    with pytest.raises(ValueError, match="restricts"):
        referential.cascade_delete(stored, SALE_ITEM_PRODUCT_FK, stored["products"])


def test_update_key_cascade_changes_only_id_columns(
    spark, odd_data, stored, written, tmp_path
):
    integrity.update_key_cascade(spark, odd_data, str(tmp_path))
    after = written.read()
    assert contents(after) != contents(stored)
    rejected_df = spark.read.parquet(str(tmp_path / "refused_changes"))
    validated_df = referential.validate_key_changes(
        stored, referential.unpivot_key_changes(dataset.key_changes(spark, odd_data))
    )
    assert collect_sorted(rejected_df) == collect_sorted(validated_df.dropna()) != []
    assert (
        collect_sorted(
            count_constraint_violations(after).filter(
                "check_name LIKE 'primary%' AND n > 0"
            )
        )
        == []
    )
    for name in stored:
        id_columns = ("customer_id", "product_id", "sale_id")
        assert collect_sorted(after[name].drop(*id_columns)) == collect_sorted(
            stored[name].drop(*id_columns)
        )


def test_each_rejected_key_change_has_a_reason(spark):
    tables = make_tables(
        spark, customers=[(key,) for key in range(1, 6)], sales=[(1, DAY, 1)]
    )
    requested_changes = [
        (1, 1, 10),
        (2, 1, 11),
        (3, 2, 3),
        (4, 3, 12),
        (5, 9, 12),
        (6, 4, 4),
        (7, 5, 10),
    ]
    changes_df = referential.unpivot_key_changes(
        make_df(spark, requested_changes, dataset.KEY_CHANGES_SCHEMA)
    )
    assert collect_sorted(
        referential.validate_key_changes(tables, changes_df), "change_id", "reason"
    ) == [
        (1, "superseded"),
        (2, None),
        (3, "new_id_taken"),
        (4, "new_id_contested"),
        (5, "unknown_old_id"),
        (7, None),
    ]


def test_repaired_sale_totals_equal_sum_of_item_totals(
    spark, odd_data, stored, written, tmp_path
):
    integrity.repair_sale_totals(spark, odd_data, str(tmp_path))
    totals = Counter()
    for sale_id, amount in collect_sorted(
        stored["sale_items"], "sale_id", "item_total"
    ):
        totals[sale_id] += amount
    expected = [(*row[:-1], totals[row[0]]) for row in collect_sorted(stored["sales"])]
    assert collect_sorted(written.read()["sales"]) == expected


@pytest.mark.parametrize("data", ["shop_data", "odd_data"])
def test_sample_is_referentially_complete_and_deterministic(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    sampled_keys_df = integrity.sample_whole_sales(spark, data_dir, str(tmp_path))
    tables = dataset.read_stored_tables(spark, data_dir)
    source = contents(tables)
    sample = contents(Warehouse(spark, str(tmp_path / "tables")).read())

    def filter_by_ids(table_name, column_index, ids):
        return [row for row in source[table_name] if row[column_index] in ids]

    n_sales = len(source["sales"])
    assert abs(len(sample["sales"]) - n_sales / 10) <= 1.5 * n_sales**0.5 + 1
    assert sample["sale_items"] == filter_by_ids(
        "sale_items", 1, {row[0] for row in sample["sales"]}
    )
    assert sample["customers"] == filter_by_ids(
        "customers", 0, {row[2] for row in sample["sales"]}
    )
    assert sample["products"] == filter_by_ids(
        "products", 0, {row[2] for row in sample["sale_items"]}
    )
    assert collect_sorted(sampled_keys_df) == sorted(
        (name, row[0]) for name, rows in sample.items() for row in rows
    )
    repartitioned_sample = referential.sample_sales(
        {name: df.repartition(5) for name, df in tables.items()}, 0.1
    )
    assert collect_sorted(repartitioned_sample["sales"]) == sample["sales"]


def test_quarantine_writes_every_row_exactly_once(spark, odd_data, tmp_path):
    cleaning.quarantine_bad_rows(spark, odd_data, str(tmp_path))
    extract_df = dataset.extract(spark, odd_data)
    valid_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("good", "rejected")
    )
    assert dict(valid_df.dtypes)["sale_date"] == "date"
    assert collect_sorted(rejected_df.drop("faults")) == collect_sorted(
        extract_df.join(valid_df, "line_no", "anti")
    )
    assert valid_df.count() + rejected_df.count() == extract_df.count()


def test_corrected_extract_differs_only_in_item_total(spark, odd_data, tmp_path):
    result_df = cleaning.recompute_item_totals(spark, odd_data, str(tmp_path))
    corrected_df = spark.read.parquet(str(tmp_path / "extract"))
    extract_df = dataset.extract(spark, odd_data)
    assert collect_sorted(corrected_df.drop("item_total")) == collect_sorted(
        extract_df.drop("item_total")
    )
    expected = collect_sorted(result_df, "line_no", "corrected_total")
    assert collect_sorted(corrected_df, "line_no", "item_total") == expected
    assert collect_sorted(correct_totals(corrected_df)) == collect_sorted(corrected_df)


def test_drop_uninformative_columns_removes_only_constant_column(
    spark, odd_data, tmp_path
):
    cleaning.drop_uninformative_columns(spark, odd_data, str(tmp_path))
    pruned_df = spark.read.parquet(str(tmp_path / "extract"))
    assert collect_sorted(pruned_df) == collect_sorted(
        dataset.extract(spark, odd_data).drop("brand")
    )


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_upsert_writes_table_actions_and_rejected_rows(spark, tmp_path, table):
    lines = in_order([line(), *(line(**{other.key: None}) for other in TABLES)])
    data_dir = write_dataset(tmp_path / "data", sales_extract=lines)
    getattr(entities, f"upsert_{table.name}")(spark, data_dir, str(tmp_path))

    merged_df = Warehouse(spark, str(tmp_path / "tables")).read()[table.name]
    file_schema = spark.read.parquet(*merged_df.inputFiles()).schema
    assert set(file_schema.names) == set(table.columns) - {"sale_date"}
    assert file_schema[table.key].metadata["primary_key"]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "actions"))) == [
        (1, "inserted")
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "rejected")), "line_no", "faults"
    ) == [
        (line_no, [f"{other.key}:missing"])
        for line_no, other in enumerate(TABLES, start=2)
        if other.key in table.columns
    ]


def test_repair_orphans_restores_parents_and_quarantines_remaining_orphans(
    spark, tmp_path
):
    data_dir = write_dataset(
        tmp_path / "data",
        sales_extract=in_order(
            [line(country="FR"), line(country="DE"), line(country="FR")]
        ),
        stored_sales=[(9, DAY, 9)],
        stored_sale_items=[line(), line(item_id=2, sale_id=9, product_id=9)],
    )
    assert collect_sorted(integrity.repair_orphans(spark, data_dir, str(tmp_path))) == [
        ("customers", 1, "restored", 2, None),
        ("products", 1, "restored", 1, None),
        ("sale_items", 2, "set_aside", None, 10),
        ("sales", 1, "restored", 1, 30),
        ("sales", 9, "set_aside", None, None),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside" / "sale_items"))
    assert collect_sorted(quarantined_df, "breaks") == [
        (["sale_items.sale_id", "sale_items.product_id"],)
    ]
    repaired_dir = str(tmp_path / "tables")
    assert {
        row.n for row in integrity.table_row_counts(spark, repaired_dir).collect()
    } == {1}
    assert integrity.foreign_key_violations(spark, repaired_dir).isEmpty()
