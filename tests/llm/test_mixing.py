from collections import Counter

import pytest

from tests.llm.corpus import empty_documents_df, with_conflicting_columns
from tillbook.llm.mixing import apply_mix, plan_mix


def corpus(spark, sizes_by_source, extra_rows=()):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w\n" * size, source)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]
    df = spark.createDataFrame(
        [*rows, *extra_rows], "doc_id long, text string, source string"
    )
    return with_conflicting_columns(df)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": [10], "a": [10] * 15, "é": [7] * 100, None: [14] * 10}
    rows = plan_mix(corpus(spark, sizes), (5, 2, 1)).collect()
    # B is capped at 30. The null source is then allocated 606 and capped at 420. The rest share 550.
    targets = {"B": 30, "a": 550 * 2 / 3, "é": 550 / 3, None: 420}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(sizes[source]) / 2
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert all(row.taken == row.size * row.copies and row.copies <= 3 for row in rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = corpus(spark, {"a": [3] * 60, "b": [5] * 9})
    weights = {"a": 1, "b": 1}
    baseline = sorted(plan_mix(docs, weights).collect())
    assert baseline == sorted(plan_mix(docs.repartition(5), weights).collect())
    assert baseline != sorted(plan_mix(docs, weights, seed=1).collect())


def test_handles_edge_case_rows_and_infeasible_budget(spark):
    edge_case_rows = [
        (90, None, "blank"),
        (91, " \t", "a"),
        (92, "x y", "a"),
        (92, "x y", "a"),
    ]
    docs = corpus(
        spark,
        {"a": [4], "unlisted": [200_000]},
        [*edge_case_rows, (None, "no id", "a")],
    )
    plan_df = plan_mix(docs, {"a": 1, "blank": 1})
    assert sorted(
        (row.doc_id, row.size, row.target, row.copies) for row in plan_df.collect()
    ) == [
        (0, 4, 24, 3),
        (1, 200_000, 0, 0),
        (90, 0, 0, 0),
        (91, 0, 24, 0),
        (92, 2, 24, 3),
        (92, 2, 24, 3),
    ]
    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert Counter((row.doc_id, row.copies) for row in mixed_df.collect()) == {
        (0, "mine"): 3,
        (92, "mine"): 6,
    }


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    plan_df = plan_mix(empty_documents_df(spark), (5, 2, 1))
    assert plan_df.count() == 0
    physical_plan = plan_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in physical_plan for name in ("Python", "Arrow", "Pandas"))
