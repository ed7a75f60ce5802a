"""Test the distributed algorithms against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df, collect_sorted
from tillbook.operators import itemsets
from tillbook.operators.frames import salted_lookup, union_all, with_group_aggregates
from tillbook.operators.graph import find_connected_components, resolve_chains
from tillbook.operators.itemsets import Baskets
from tillbook.operators.ranking import compute_lower_medians, with_global_row_number


def test_resolve_chains_handles_long_chains_and_flags_cycles(spark):
    rng = random.Random(1)
    id_mapping = {old_id: old_id + 1 for old_id in range(300)}
    id_mapping |= {old_id: 1000 + (old_id + 1) % 16 for old_id in range(1000, 1016)}
    for old_id in range(2000, 2150):
        id_mapping[old_id] = rng.choice(
            [5, 1003, old_id - 1, rng.randrange(2000, 2200)]
        )

    def follow_chain(start):
        visited, node = set(), start
        while node in id_mapping and node not in visited:
            visited.add(node)
            node = id_mapping[node]
        return (
            (start, None, None, True)
            if node in id_mapping
            else (start, node, len(visited), False)
        )

    resolved_df = resolve_chains(
        make_df(spark, list(id_mapping.items()), "old_id bigint, new_id bigint")
    )
    assert collect_sorted(resolved_df) == [
        follow_chain(start) for start in sorted(id_mapping)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(800, 999))]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted(
            find_connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("chunk_size", "min_baskets"), [(64, 3), (7, 9), (2, 4), (7, 1)]
)
def test_frequent_itemsets_are_exact_regardless_of_deferred_baskets(
    spark, chunk_size, min_baskets
):
    rng = random.Random(3)
    baskets = [
        rng.choices(range(25), k=rng.choice([1, 2, 3, 4, 5, 6, 14])) for _ in range(130)
    ]
    baskets += [[*range(100, 110), extra] for extra in range(4)]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(set(basket)), size)
    )
    lines = [
        (sale_id, product_id)
        for sale_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    miner = Baskets(
        make_df(spark, lines, "sale_id bigint, product_id bigint"), chunk_size
    )
    assert miner.count == len(baskets)
    assert collect_sorted(
        union_all(miner.frequent_sets(min_baskets, max_size=4))
    ) == sorted(
        (list(itemset), n) for itemset, n in support_counts.items() if n >= min_baskets
    )


def test_full_catalog_basket_is_counted_without_enumerating_its_pairs(spark):
    n_products = 200_000
    lines_df = spark.range(n_products).selectExpr(
        "id AS product_id",
        "explode(array(-1, id DIV 2, 1000000 + id DIV 2)) AS sale_id",
    )
    (pairs_df,) = Baskets(lines_df).frequent_sets(min_baskets=3, max_size=2)
    assert collect_sorted(pairs_df.groupBy("n_baskets").count()) == [
        (3, n_products // 2)
    ]


def test_large_baskets_without_frequent_pairs_generate_no_candidates(
    spark, monkeypatch
):
    original_extend_sets = itemsets.extend_sets
    candidate_counts = []

    def extend_sets_spy(itemsets_df, products):
        candidate_counts.append(original_extend_sets(itemsets_df, products).count())
        return original_extend_sets(itemsets_df, products)

    monkeypatch.setattr(itemsets, "extend_sets", extend_sets_spy)
    lines_df = spark.range(200 * 500).selectExpr(
        "id AS product_id",
        "explode(array(-1 - id DIV 500, 2 * id, 2 * id + 1)) AS sale_id",
    )
    (pairs_df,) = Baskets(lines_df).frequent_sets(min_baskets=3, max_size=2)
    assert (pairs_df.count(), candidate_counts) == (0, [0])


def test_salted_joins_distribute_hot_key_and_preserve_rows(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 2000, 0, id DIV 2) AS key")
    key_counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("n"))
    expected = collect_sorted(skewed_df.join(key_counts_df, "key"), "id", "n")
    for joined_df in (
        salted_lookup(skewed_df, key_counts_df, ["key"], spread_by="id"),
        with_group_aggregates(skewed_df, ["key"], ["count(*) AS n"], spread_by="id"),
    ):
        assert collect_sorted(joined_df, "id", "n") == expected
        assert (
            max(Counter(joined_df.select(F.spark_partition_id()).collect()).values())
            < 900
        )


def test_lower_medians_are_exact_across_blocks(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randint(-50, 50) for _ in range(size)] for size in (1, 2, 9, 500)
    }
    df = make_df(
        spark, [(g, v) for g, values in groups.items() for v in values], "g int, v int"
    )
    assert collect_sorted(compute_lower_medians(df, ["g"], "v", block_width=7)) == [
        (key, median_low(values), len(values)) for key, values in groups.items()
    ]


def test_global_row_numbers_are_sequential_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("id", "nullif(id % 3, 1) AS score")
    expected = sorted(range(1000), key=lambda key: ([1, 2, 0][key % 3], key))
    numbered_df = with_global_row_number(df, [F.desc_nulls_last("score"), F.asc("id")])
    assert collect_sorted(numbered_df, "place", "id") == list(
        enumerate(expected, start=1)
    )
