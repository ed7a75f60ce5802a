"""Exact Jaccard similarity join on word shingles, with prefix filtering in multiple global orders.

Two sufficiently similar sets must share a prefix token under any global token order. The first
order generates candidate pairs, the other orders filter them (Rong et al., "Efficient and Scalable
Processing of String Similarity Join", 2013), and the remaining pairs are verified on the text.

Large groups are never expanded into all their pairs. Identical sets are deduplicated to one
representative. Documents that share a prefix token are then compared with a single hub document,
which connects clusters of near-duplicates. After that, only pairs that are still in different
connected components are compared. If there are many, a sample per document is verified first,
since each edge found eliminates further candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import find_component_roots
from tillbook.llm.documents import filter_documents_by_id, select_texts
from tillbook.llm.shingles import ShingleOrders, shingle_hashes, shingles
from tillbook.llm.tasks import map_rows, map_slices, saved, values
from tillbook.operators.frames import lookup, salted_lookup, with_group_aggregates

_SETS_SCHEMA = "doc_id long, size long, digest binary, prefix array<long>"
_CANDIDATES_SCHEMA = "doc_id long, text binary, others array<array<int>>"
_EDGES_SCHEMA = "a long, b long, n_shared long, n_union long"
# Above _FEW_PAIRS pairs per posting, run sampling rounds first, growing the sample each round.
_FEW_PAIRS = 16
_FIRST_PARTNERS = 4
_TRIAL_GROWTH = 8
_POSTING_COLUMNS = "doc_id, size, max_partner, n_open"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria, plus prefix filter settings that affect performance but not results.

    The orders are broadcast and take ``2 * n_orders * 2**counter_bits`` bytes. More counters
    separate rare shingles from common ones more accurately, which helps on larger corpora.
    """

    n_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    counter_bits: int = 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.n_words, self.n_orders) < 1:
            raise ValueError(
                "need a threshold in (0, 1], and at least one word and one order"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator()

    def prefix_length(self, size: int) -> int:
        """Return one more than the most shingles a set of this size can leave unshared in a match."""
        return size - math.ceil(self.ratio * size) + 1


DEFAULT_SIMILARITY = SimilarityConfig()


def find_similar_components(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the document's connected component.

    A text with fewer than ``n_words`` words is a single shingle. Null or blank text has no shingles
    and matches nothing. Texts are compared in full regardless of length. Duplicate rows are
    preserved, and rows that share an id count as one document. Rows with a null id and extra
    columns are ignored, and empty input returns no rows.
    """
    join = _PrefixFilterJoin(docs, similarity)
    edges = join.verified(join.hub_pairs())
    n_partners = _FIRST_PARTNERS
    cross_postings = join.divided_by(find_component_roots(edges))
    while join.trial_pays(cross_postings, n_partners):
        edges = edges.union(
            join.verified(join.pairs_across(cross_postings, n_partners))
        )
        cross_postings = join.divided_by(find_component_roots(edges))
        n_partners = _TRIAL_GROWTH * n_partners
    edges = edges.union(join.verified(join.pairs_across(cross_postings)))
    roots = find_component_roots(edges).toDF("set_id", "root")
    return salted_lookup(
        join.members, roots, ["set_id"], spread_by="doc_id"
    ).selectExpr("doc_id", "n_shingles", "coalesce(root, set_id) AS component_id")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between similar but distinct shingle sets, and each document's ``set_id``.

    ``set_id`` is the smallest id among the documents with that set. Edges have ``a`` < ``b``,
    ``n_shared`` and ``n_union``. The edge count is quadratic in the size of a near-duplicate
    cluster, so prefer ``find_similar_components`` if only the clusters are needed. Nulls,
    duplicate rows and other special cases are handled as in that function.
    """
    join = _PrefixFilterJoin(docs, similarity)
    empty_roots = docs.sparkSession.range(0).selectExpr("id AS node", "id AS root")
    return join.verified(join.pairs_across(join.divided_by(empty_roots))), join.members


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    components = find_similar_components(docs, similarity)
    return filter_documents_by_id(docs, components.filter("doc_id = component_id"))


class _PrefixFilterJoin:
    """A materialized prefix index over one corpus, with candidate generation and verification."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        self._texts = select_texts(docs)
        self._orders = ShingleOrders(
            self._texts,
            similarity.n_words,
            similarity.n_orders,
            similarity.counter_bits,
        )
        shingle_sets = saved(
            map_rows(
                self._texts,
                partial(_build_set_row, similarity, self._orders),
                _SETS_SCHEMA,
            )
        )
        self.members = saved(
            with_group_aggregates(
                shingle_sets.select("doc_id", "size", "digest"),
                ["digest"],
                ["min(doc_id) AS first_id"],
                spread_by="doc_id",
            ).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "IF(size = 0, doc_id, first_id) AS set_id",
            )
        )
        distinct_sets = _semi_join_ids(
            shingle_sets, self.members.filter("doc_id = set_id")
        )
        self._postings = saved(_build_shared_postings(distinct_sets, similarity.ratio))

    def hub_pairs(self) -> DataFrame:
        """Pair each document with the hub of each of its prefix tokens."""
        return (
            self._postings.withColumnRenamed("hub", "other")
            .filter(f"doc_id <> other.doc_id AND {self._can_match()}")
            .selectExpr("other.doc_id AS a", "doc_id AS b")
            .distinct()
        )

    def divided_by(self, roots: DataFrame) -> DataFrame:
        """Return the postings of tokens that span multiple components.

        Each posting has its ``component``, plus its token's ``largest`` component and ``n_postings``.
        """
        postings = saved(
            lookup(self._postings, roots.toDF("doc_id", "root"), ["doc_id"])
            .withColumn("component", F.coalesce("root", "doc_id"))
            .drop("hub", "root")
        )
        cross_tokens = (
            postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                F.max(F.struct("count", "component")).alias("most"),
                F.sum("count").alias("n"),
            )
            .filter("n > most.count")
            .selectExpr("token", "most.component AS largest", "n AS n_postings")
        )
        return saved(
            salted_lookup(postings, cross_tokens, ["token"], "doc_id", "inner")
        )

    def trial_pays(self, cross_postings: DataFrame, n_partners: int) -> bool:
        """Return whether cross-component pairs far outnumber both the postings and a sample's pairs."""
        minority_postings = cross_postings.filter("component <> largest")
        n_minority, n_pairs = minority_postings.selectExpr(
            "count(*)", "sum(double(n_postings))"
        ).first()
        pair_threshold = _FEW_PAIRS * self._postings.count()
        return n_minority > 0 and n_pairs > max(
            pair_threshold, _TRIAL_GROWTH * n_partners * n_minority
        )

    def pairs_across(
        self, cross_postings: DataFrame, n_partners: int | None = None
    ) -> DataFrame:
        """Return the candidate pairs that share a token but are in different components.

        If ``n_partners`` is set, only about that many partners are sampled per posting. One side of
        the join is limited to postings outside the token's largest component, so pairs within that
        component are never generated.
        """
        minority_postings = cross_postings.filter("component <> largest").selectExpr(
            "token", f"struct({_POSTING_COLUMNS}, component) AS other"
        )
        if n_partners:
            cross_postings = cross_postings.filter(
                f"pmod(xxhash64(token, doc_id), n_postings) < {n_partners}"
            )
        return (
            salted_lookup(
                cross_postings, minority_postings, ["token"], "doc_id", "inner"
            )
            .filter("component = largest OR component < other.component")
            .filter(self._can_match())
            .selectExpr(
                "least(doc_id, other.doc_id) AS a",
                "greatest(doc_id, other.doc_id) AS b",
            )
            .distinct()
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the prefix filter in all other orders and meet the threshold."""
        pairs = saved(pairs)
        candidate_ids = pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct()
        build_row = partial(_build_candidate_row, self._similarity, self._orders)
        candidates = saved(
            map_rows(
                _semi_join_ids(self._texts, candidate_ids),
                build_row,
                _CANDIDATES_SCHEMA,
            )
        )
        prefixes_overlap = "forall(zip_with(others_a, others_b, (x, y) -> arrays_overlap(x, y)), met -> met)"
        filtered_pairs = (
            _join_pair_sides(pairs, candidates, "others")
            .filter(prefixes_overlap)
            .select("a", "b")
        )
        text_pairs = _join_pair_sides(filtered_pairs, candidates, "text").select(
            "a", "b", "text_a", "text_b"
        )
        return saved(
            map_slices(
                text_pairs, partial(_verify_pairs, self._similarity), _EDGES_SCHEMA
            )
        )

    def _can_match(self) -> str:
        """Return a SQL predicate for whether a posting and ``other`` can reach the threshold.

        Assumes that their token is the first one they share. Consider the set whose prefix ends
        first: each shared token is either in its suffix or in both prefixes, and in the latter case
        it is counted in the ``n_open`` of both postings.
        """
        numerator, denominator = self._similarity.ratio.as_integer_ratio()
        max_suffix_length = (
            f"({numerator} * greatest(size, other.size) - 1) DIV {denominator}"
        )
        max_overlap = f"least(n_open, other.n_open) + {max_suffix_length}"
        return (
            "size <= other.max_partner AND other.size <= max_partner"
            f" AND {numerator + denominator} * ({max_overlap}) >= {numerator} * (size + other.size)"
        )


def _build_set_row(
    similarity: SimilarityConfig, orders: ShingleOrders, doc_id: int, text: bytes
) -> Iterator:
    hashes = shingle_hashes(text, similarity.n_words)
    prefix = orders.prefix(hashes, 0, similarity.prefix_length(len(hashes)))
    yield doc_id, len(hashes), blake2b(hashes, digest_size=20).digest(), prefix


def _build_candidate_row(
    similarity: SimilarityConfig, orders: ShingleOrders, doc_id: int, text: bytes
) -> Iterator:
    """Yield a text with its prefixes in the other orders. 32-bit keys are enough for filtering."""
    hashes = shingle_hashes(text, similarity.n_words)
    prefix_length = similarity.prefix_length(len(hashes))
    other_prefixes = (
        orders.prefix(hashes, order, prefix_length)
        for order in range(1, similarity.n_orders)
    )
    yield doc_id, text, [keys.astype(np.int32) for keys in other_prefixes]


def _semi_join_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids_df``.

    The ids grow with the corpus, so they are not broadcast. A shuffle hash join avoids a sort.
    """
    return df.join(ids_df.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")


def _join_pair_sides(pairs: DataFrame, candidates: DataFrame, column: str) -> DataFrame:
    """Join ``column`` onto both sides of each pair.

    The hub side is joined last, when its skewed partitions are large enough for Spark to split.
    """
    for side in "ba":
        side_df = candidates.selectExpr(
            f"doc_id AS {side}", f"{column} AS {column}_{side}"
        )
        pairs = lookup(pairs, side_df, [side], "inner")
    return pairs


def _build_shared_postings(shingle_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Build postings for the prefix tokens in the first order that could still produce a match.

    If a token is the first that two sets share, only the shingles from that position onward can
    overlap. This gives an upper bound on the partner's size, ``max_partner``. ``n_open`` counts the
    prefix tokens from that position onward that also occur in another prefix. ``leads`` is true if
    a set can be the smaller one of a pair, meaning its bound is at least its own size. Among those
    sets, a token's ``hub`` is the one with the fewest rarer shingles, which in a near-duplicate
    cluster is the one closest to the common text.
    """
    bound_numerator = ratio.numerator + ratio.denominator
    bound_denominator = ratio.numerator
    postings = shingle_sets.selectExpr(
        "doc_id", "size", "posexplode(prefix) AS (position, token)"
    )
    shared_postings = with_group_aggregates(
        postings, ["token"], ["count(*) AS n"], "doc_id", having="n > 1"
    )
    shared_postings = shared_postings.drop("n").selectExpr(
        "*",
        f"(size - position) * {bound_numerator} DIV {bound_denominator} - size AS max_partner",
        "row_number() OVER (PARTITION BY doc_id ORDER BY position DESC) AS n_open",
    )
    shared_postings = saved(
        shared_postings.withColumn("leads", F.expr("max_partner >= size"))
    )
    token_aggregates = [
        f"min(struct(position, {_POSTING_COLUMNS})) FILTER (WHERE leads) AS hub",
        "min(size) FILTER (WHERE leads) AS least_size",
        "max(max_partner) FILTER (WHERE leads) AS most_size",
    ]
    return (
        with_group_aggregates(
            shared_postings,
            ["token"],
            token_aggregates,
            "doc_id",
            having="hub IS NOT NULL",
        )
        .filter("max_partner >= least_size AND size <= most_size")
        .select("token", "doc_id", "size", "max_partner", "n_open", "hub")
    )


def _verify_pairs(similarity: SimilarityConfig, pairs: pa.RecordBatch) -> np.ndarray:
    get_shingles = lru_cache(maxsize=2)(partial(shingles, n_words=similarity.n_words))
    ratio, edges = similarity.ratio, []
    for a, b, text_a, text_b in values(pairs):
        shingles_a = get_shingles(text_a)
        shingles_b = get_shingles(text_b)
        n_shared = len(shingles_a & shingles_b)
        n_union = len(shingles_a) + len(shingles_b) - n_shared
        if n_shared and n_shared >= ratio * n_union:
            edges.append((a, b, n_shared, n_union))
    return np.array(edges, np.int64).reshape(-1, 4).T
