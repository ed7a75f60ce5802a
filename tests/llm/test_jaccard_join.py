import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    empty_documents_df,
    prose,
)
from tillbook.llm import jaccard_join
from tillbook.llm.components import find_component_roots
from tillbook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def corpus() -> list[str | None]:
    chain_words = prose(5, 400).split()
    return [
        *EDGE_CASE_TEXTS,
        apply_random_edits(prose(1, 30_000), 0, 50),
        *[
            apply_random_edits(prose(n % 4, 60 + 30 * (n % 4)), n, 1 + n % 3)
            for n in range(90)
        ],
        *[" ".join(chain_words[start : start + 104]) for start in range(290, -1, -10)],
        *[f"{prose(7, 60)} {prose(100 + n, 4 + n % 9)}" for n in range(30)],
        *[prose(8, n_words) for n_words in (12, 14)],
        *[prose(9, n_words) for n_words in (83, 104)],
    ]


def brute_force_similar_pairs(texts) -> tuple[list[set], dict]:
    shingle_sets = []
    for text in texts:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
    sizes_by_pair = {
        (a, b): (
            overlap := len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap,
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
    }
    return shingle_sets, {
        pair: sizes
        for pair, sizes in sizes_by_pair.items()
        if sizes[0] and 100 * sizes[0] >= 80 * sizes[1]
    }


def reference_components(n_documents: int, edges) -> list[int]:
    labels = list(range(n_documents))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


@pytest.fixture
def n_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification batch."""
    original_verified = jaccard_join._PrefixFilterJoin.verified
    counts = []

    def count_and_verify(join, pairs_df):
        counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(jaccard_join._PrefixFilterJoin, "verified", count_and_verify)
    return counts


def test_components_match_brute_force(spark):
    shingle_sets, edges = brute_force_similar_pairs(texts := corpus())
    component_ids = reference_components(len(texts), edges)
    actual = collect_by_id(find_similar_components(documents(spark, texts)))
    assert {doc_id: tuple(row[1:]) for doc_id, row in actual.items()} == dict(
        enumerate(zip(map(len, shingle_sets), component_ids, strict=True))
    )


def test_approximate_orderings_find_all_similar_pairs(spark):
    shingle_sets, edges = brute_force_similar_pairs(texts := corpus())
    set_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(n_orders=5, counter_bits=3)
    )
    assert {
        doc_id: row.set_id for doc_id, row in collect_by_id(members_df).items()
    } == dict(enumerate(set_ids))
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (*pair, *sizes) for pair, sizes in edges.items() if set(pair) <= set(set_ids)
    )


@pytest.mark.parametrize("threshold", [0.35, 0.8])
def test_filter_bounds_hold_for_overlapping_sets_of_varying_size(spark, threshold):
    rng = random.Random(2)
    samples = (
        rng.sample(range(size + 4), size) for size in rng.choices(range(1, 30), k=400)
    )
    token_sets = list(
        {frozenset([*sample, *[100 + n] * (n % 2)]) for n, sample in enumerate(samples)}
    )
    docs = documents(spark, [" ".join(map(str, tokens)) for tokens in token_sets])
    pairs_df, _ = find_similar_pairs(
        docs, SimilarityConfig(n_words=1, threshold=threshold, counter_bits=4)
    )
    assert sorted((row.a, row.b) for row in pairs_df.collect()) == [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if 100 * len(token_sets[a] & token_sets[b])
        >= round(100 * threshold) * len(token_sets[a] | token_sets[b])
    ]


def test_large_component_without_hub_verifies_few_pairs(spark, n_pairs):
    texts, rng = [], random.Random(3)
    for n in range(900):
        words = prose(1, 170).split()
        words[rng.randrange(5, 80)] = words[rng.randrange(90, 165)] = f"edit{n}"
        texts.append(" ".join(words))
    actual = collect_by_id(find_similar_components(documents(spark, texts)))
    expected = reference_components(len(texts), brute_force_similar_pairs(texts)[1])
    assert [actual[n].component_id for n in range(len(texts))] == expected
    assert len(n_pairs) > 2 and sum(n_pairs) < 60 * len(texts)


def test_large_clusters_are_not_expanded_into_all_pairs(spark, n_pairs):
    near_duplicates = [apply_random_edits(prose(1, 200), n, 1) for n in range(400)]
    shared_prefix_texts = [f"{prose(2, 70)} {prose(1000 + n, 30)}" for n in range(400)]
    docs = documents(
        spark,
        [*near_duplicates, *shared_prefix_texts, *[prose(3, 50)] * 401],
        [*range(1200), 800],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, *range(400, 801)]
    assert sum(n_pairs) < 2000


@pytest.mark.parametrize("links_per_block", [7, 1000])
def test_long_path_graph_has_single_root(spark, links_per_block):
    nodes = random.Random(1).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        list(zip(nodes, nodes[1:], strict=False)), "a long, b long"
    )
    assert dict(
        find_component_roots(edges_df, links_per_block).collect()
    ) == dict.fromkeys(range(1, 60), 0)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_components(empty_documents_df(spark)).count() == 0
