"""Parquet table upserts, date partitioning, bucketing and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import get_final_plan, make_df, collect_sorted
from tillbook.model import FOREIGN_KEYS, SALES, build_table_schema
from tillbook.queries.storage import key_bucketed_layout
from tillbook.scratch import materialize, get_scratch_root, temporary_steps
from tillbook.sources import dataset, files
from tillbook.sources.keyed_table import KeyedTable, partition_by_key_range
from tillbook.sources.layouts import BucketedTable
from tillbook.sources.warehouse import open_model_table

KEY_VALUE_SCHEMA = "id bigint, value string"


def june_date(day: int) -> date:
    return date(2025, 6, day)


def make_sales_df(spark, day_by_sale_id: dict[int, int]):
    return make_df(
        spark,
        [(key, june_date(day), 1) for key, day in day_by_sale_id.items()],
        build_table_schema(SALES),
    )


def get_scan_metric(df, metric: str) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(metric).value()


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["id"], partition_by_key_range("id", 10)
    )
    expected = {key: "first" for key in (-15, 1, 2, 11, 21)}
    table.upsert(make_df(spark, list(expected.items()), KEY_VALUE_SCHEMA))
    for updates in ({2: None, 11: "first", 35: "new"}, {1: "second", 35: ""}):
        partitions_before = table.partitions()
        table.upsert(make_df(spark, list(updates.items()), KEY_VALUE_SCHEMA))
        expected |= updates
        assert collect_sorted(table.read()) == sorted(expected.items())
        rewritten = dict(table.partitions().items() - partitions_before.items())
        assert sorted(rewritten) == ["id_by_10=0", "id_by_10=3"]
    assert "Join" not in get_final_plan(table.read())
    assert table.superseded() == [
        f"{tmp_path}/revision=1/id_by_10=0",
        f"{tmp_path}/revision=2",
    ]

    matching_df = table.read_matching(make_df(spark, [(11,), (12,)], "id bigint"))
    assert collect_sorted(matching_df) == [(11, "first")]
    assert all("id_by_10=1/" in path for path in matching_df.inputFiles())
    with pytest.raises(ValueError, match="not partitioned by"):
        KeyedTable(
            spark,
            str(tmp_path),
            KEY_VALUE_SCHEMA,
            ["id"],
            partition_by_key_range("id", 20),
        ).read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["id"])
    table.replace(make_df(spark, [(1, "kept")], KEY_VALUE_SCHEMA))
    failing_df = spark.range(9).selectExpr(
        "id", "IF(id = 8, raise_error('disk full'), 'x') AS value"
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
        assert collect_sorted(table.read()) == [(1, "kept")]
    table.upsert(make_df(spark, [(2, "added")], KEY_VALUE_SCHEMA))
    assert collect_sorted(table.read()) == [(1, "kept"), (2, "added")]


def test_date_range_filter_prunes_partitions(spark, tmp_path):
    table = open_model_table(spark, str(tmp_path), SALES)
    table.replace(make_sales_df(spark, {day: day for day in range(1, 11)}))
    assert get_scan_metric(table.read(), "numFiles") == 10
    two_days_df = table.read().filter("sale_date BETWEEN '2025-06-03' AND '2025-06-04'")
    assert get_scan_metric(two_days_df, "numFiles") == 2


def test_upsert_rewrites_only_affected_date_partitions(spark, tmp_path):
    table = open_model_table(spark, str(tmp_path), SALES)
    table.replace(make_sales_df(spark, {1: 1, 2: 2, 3: 2, 4: 3}))
    updates_df = make_sales_df(spark, {1: 16, 2: 16, 5: 16})
    table.upsert(updates_df)
    expected = collect_sorted(make_sales_df(spark, {1: 16, 2: 16, 3: 2, 4: 3, 5: 16}))
    assert collect_sorted(table.read()) == expected
    revisions = table.revisions.current()
    rewritten_days = sorted(
        path.name[-2:] for path in Path(revisions[-1]).glob("sale_date=*")
    )
    assert rewritten_days == ["01", "02", "16"]

    table.upsert(updates_df)
    assert table.revisions.current() == revisions


@pytest.mark.parametrize("foreign_key", FOREIGN_KEYS, ids=lambda key: key.name)
def test_bucketing_prunes_lookups_and_avoids_join_shuffle(
    spark, configure, shop_data, tmp_path, foreign_key
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.parquet.filterPushdown": "false"})
    parent, child = BucketedTable.for_foreign_key(
        spark, str(tmp_path), foreign_key, n_buckets=4
    )
    for bucketed_table in (parent, child):
        bucketed_table.write(dataset.stored(spark, shop_data, bucketed_table.table))
    spark.sql(f"DROP TABLE {child.name}")

    child_df = dataset.stored(spark, shop_data, foreign_key.child)
    column = foreign_key.column
    value = child_df.first()[column]
    assert collect_sorted(child.lookup(value)) == collect_sorted(
        child_df.filter(f"{column} = {value}")
    )
    same_bucket_df = child_df.filter(
        f"pmod(hash({column}), 4) = pmod(hash({value}L), 4)"
    )
    assert (
        get_scan_metric(child.lookup(value), "numOutputRows") == same_bucket_df.count()
    )
    assert "Exchange" not in get_final_plan(parent.read().join(child.read(), column))


@pytest.mark.parametrize("n_buckets", [4, 64])
def test_bucketed_tables_join_without_exchange(
    spark, configure, data_root, tmp_path, n_buckets
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    totals_df = key_bucketed_layout(
        spark, str(data_root / "sf0.001"), str(tmp_path), n_buckets
    )
    assert "Exchange" not in get_final_plan(totals_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_temporary_steps_cleans_up_only_results_created_in_block(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps(spark):
        path, *_ = materialize(outer_df).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=sc))
