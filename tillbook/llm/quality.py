"""Document quality classifier trained on graded ratings with ordinal cumulative-link regression.

A linear model over hashed text features gives each document a single score. Ordered thresholds
divide the score range into grades (McCullagh, "Regression Models for Ordinal Data", 1980):

    P(grade >= g) = sigmoid(score - threshold[g])

One model therefore provides both an expected grade for ranking and the probability of reaching any
given grade for filtering.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import mix
from tillbook.llm.documents import select_with_id, select_texts, to_utf8_bytes
from tillbook.llm.tasks import map_rows, saved, ship_package

FEATURE_BITS = 20
MAX_EXAMPLES = 10_000

_WORD_TRANSLATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    (ascii_uppercase + ascii_lowercase + digits).encode(),
    b"A" * 26 + b"a" * 26 + b"0" * 10,
)
_NON_ASCII_BYTES = bytes(range(128, 256))
_STEM_BYTES = (4, 6)
# Word ratios are thermometer-encoded, with one feature for each 1/16 that the ratio reaches.
_RATIO_BINS = 16
_N_STEPS = 200
_STEP_SIZE = 0.25
_STEPS_PER_FULL_PASS = 20
_EXAMPLES_PER_BLOCK = 250


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending ``grades``, the thresholds between them, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def judge(self, text: bytes, min_grade: float) -> tuple[float | None, float]:
        """Return the expected grade and the probability of a grade of at least ``min_grade``."""
        if not len(self.grades):
            return None, 1.0
        features = extract_text_features(text)
        score = (
            self.weights[features].sum(dtype=np.float64) if len(features) else -np.inf
        )
        tail_probs = np.concatenate([[1.0], _sigmoid(score - self.thresholds), [0.0]])
        expected_grade = (tail_probs[:-1] - tail_probs[1:]) @ self.grades
        return float(expected_grade), float(
            tail_probs[self.grades.searchsorted(min_grade)]
        )


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the distinct hashed features of the full text.

    Features cover words and word prefixes; the fraction of words with each shape, such as ``Aa.``
    or ``A!``; and the fractions of consecutively repeated words and of duplicate trigrams.
    """
    words = text.translate(_WORD_TRANSLATION_TABLE).split()
    unique_words = list(set(words))
    char_classes = np.frombuffer(
        b" " + text.translate(_SHAPE_TRANSLATION_TABLE, _NON_ASCII_BYTES), np.uint8
    )
    shapes = char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes().split()
    ratios = {shape: n / len(shapes) for shape, n in Counter(shapes).items()}
    if len(words) > 2:
        trigrams = set(zip(words, words[1:], words[2:], strict=False))
        ratios[b"same word"] = sum(map(eq, words, words[1:])) / len(words)
        ratios[b"same run"] = 1 - len(trigrams) / (len(words) - 2)
    ratio_features = [
        b"%b %d" % (name, bin_index)
        for name, ratio in ratios.items()
        for bin_index in range(int(ratio * _RATIO_BINS))
    ]
    prefixes = np.array(unique_words, "S8").view("<u8")
    hashes = [mix(prefixes & (256**n - 1), seed=n) for n in _STEM_BYTES]
    hashes.append(
        mix(np.fromiter(map(crc32, unique_words + ratio_features), np.uint64))
    )
    features = np.sort((np.concatenate(hashes) >> (64 - FEATURE_BITS)).astype(np.int32))
    return features[np.diff(features, prepend=-1) > 0]


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.05,
) -> QualityModel:
    """Fit a model to ``ratings``, which has ``doc_id`` and a numeric ``grade`` with a few levels.

    At most ``max_examples`` ratings are sampled, by id hash. Only the sample is broadcast, and only
    its features are collected to the driver. ``penalty`` is the L1 (lasso) regularization strength,
    which leaves most weights at zero.

    Ratings containing nulls are dropped and exact duplicates are removed, but conflicting grades
    for a document are all kept. With no ratings, the model predicts a null expected grade and
    rejects nothing.
    """
    valid_ratings = (
        select_with_id(ratings, F.col("grade").cast("double").alias("grade"))
        .dropna()
        .distinct()
    )
    sample = saved(
        valid_ratings.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(
            max_examples
        )
    )

    def featurize(doc_id: int, text: bytes, grade: float) -> Iterator[tuple]:
        yield doc_id, grade, extract_text_features(text).tobytes()

    examples = select_texts(docs).join(F.broadcast(sample), "doc_id")
    examples = map_rows(
        examples, featurize, "doc_id long, grade double, features binary"
    )
    rows = sorted(examples.distinct().collect())
    features = [np.frombuffer(row.features, np.int32) for row in rows]
    return fit_ordinal_regression(
        features, np.array([row.grade for row in rows]), penalty
    )


def score_quality(docs: DataFrame, model: QualityModel, min_grade: float) -> DataFrame:
    """Return each row's ``expected_grade`` and ``tail_probability``, P(grade >= ``min_grade``).

    Texts are scored without truncation or a shuffle. Null or blank text gets the lowest grade.
    Duplicate rows are scored separately. Rows with a null id and extra columns are ignored, and
    empty input returns no rows.
    """
    prediction = _build_score_column(docs.sparkSession, model, min_grade).alias(
        "verdict"
    )
    return select_with_id(docs, prediction).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Keep rows that reach ``min_grade`` with at least ``min_probability``, with all columns."""
    probability = _build_score_column(docs.sparkSession, model, min_grade)[
        "tail_probability"
    ]
    return docs.filter(F.col("doc_id").isNotNull() & (probability >= min_probability))


def fit_ordinal_regression(
    features: list[np.ndarray], ratings: np.ndarray, penalty: float
) -> QualityModel:
    """Maximize the penalized likelihood by proximal gradient steps with Adam momentum and scaling.

    The lasso is adaptive: the better a feature separates the grades on its own, the lower its
    penalty. A rare abusive word can thus get a large weight while words that merely co-occur with
    it do not. The penalty also grows with the square root of the example count, as gradient noise
    does.

    Thresholds stay ordered because they are parameterized as the first threshold and the log of
    each gap. Most steps use only the active set: features that had a nonzero weight, or a gradient
    exceeding their penalty, at the last full pass.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), weights)
    doc_freq = np.zeros(len(weights), np.int32)
    for coefs_or_ids in features:
        doc_freq[coefs_or_ids] += 1
    # Drop features that occur in only one example, since they could only overfit it.
    is_used = doc_freq > 1
    doc_freq = doc_freq[is_used]
    all_entries = list(_iter_sparse_entries(features, is_used))
    feature_means = doc_freq / len(features)

    n_cuts = len(grades) - 1
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    params = np.concatenate(
        [
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
            np.zeros(len(feature_means)),
        ]
    )
    penalty_factors = np.maximum(1, np.sqrt(doc_freq) / 5) / (
        1 + _log_likelihood_ratios(all_entries, doc_freq, labels)
    )
    l1_penalties = np.append(
        np.zeros(n_cuts), penalty * np.sqrt(len(labels)) * penalty_factors
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _N_STEPS + 1):
        coefs_or_ids = params[n_cuts:]
        if is_full_pass := step % _STEPS_PER_FULL_PASS == 1:
            entries = all_entries
        scores = sum(
            np.bincount(row, coefs_or_ids[column], len(labels))
            for row, column in entries
        )
        score_grad, cut_grad = _loss_gradients(
            scores - feature_means @ coefs_or_ids, labels, params[:n_cuts]
        )
        weight_grad = -feature_means * score_grad.sum()
        for row, column in entries:
            np.add.at(weight_grad, column, score_grad[row])
        if is_full_pass:
            is_active = (coefs_or_ids != 0) | (
                np.abs(weight_grad) > l1_penalties[n_cuts:]
            )
            entries = [
                (row[is_active[column]], column[is_active[column]])
                for row, column in entries
            ]
        weight_grad *= is_active
        gradient = np.append(cut_grad, weight_grad)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step, 50)
        learning_rate = (
            _STEP_SIZE
            * min(step / 20, 1, 3 * (1 - step / _N_STEPS))
            / (np.sqrt(second_moment) + 1)
        )
        updated = params - learning_rate * first_moment
        params = np.sign(updated) * np.maximum(
            0, np.abs(updated) - learning_rate * l1_penalties
        )
    weights[is_used] = params[n_cuts:]
    return QualityModel(
        grades,
        _cuts_to_thresholds(params[:n_cuts]) + feature_means @ params[n_cuts:],
        weights,
    )


def _iter_sparse_entries(
    features: list[np.ndarray], is_used: np.ndarray
) -> Iterator[tuple]:
    """Yield (example, column) index arrays for the used features, in blocks to limit memory use."""
    column_index = np.cumsum(is_used, dtype=np.int32) - 1
    for start in range(0, len(features), _EXAMPLES_PER_BLOCK):
        used_features = [
            ids[is_used[ids]] for ids in features[start : start + _EXAMPLES_PER_BLOCK]
        ]
        rows = start + np.repeat(
            np.arange(len(used_features)), [len(ids) for ids in used_features]
        )
        yield rows.astype(np.min_scalar_type(len(features))), column_index[
            np.concatenate(used_features)
        ]


def _log_likelihood_ratios(
    entries: list[tuple], doc_freq: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each feature's log-likelihood ratio against the base rate, at its best threshold."""
    max_ratio = np.zeros(len(doc_freq))
    for cut in range(labels.max()):
        is_low = labels <= cut
        n_low = np.zeros(len(doc_freq))
        for row, column in entries:
            np.add.at(n_low, column[is_low[row]], 1.0)
        class_stats = (n_low, is_low.mean()), (doc_freq - n_low, 1 - is_low.mean())
        ratio = sum(
            n * np.log(np.maximum(n, 1) / (doc_freq * base_rate))
            for n, base_rate in class_stats
        )
        max_ratio = np.maximum(max_ratio, ratio)
    return max_ratio


def _loss_gradients(scores: np.ndarray, labels: np.ndarray, cuts: np.ndarray) -> tuple:
    """Return the negative log-likelihood gradients with respect to ``scores`` and ``cuts``."""
    edges = np.concatenate([[-np.inf], _cuts_to_thresholds(cuts), [np.inf]])
    prob_above = _sigmoid(scores - edges[labels + 1])
    prob_below = _sigmoid(edges[labels] - scores)
    gap_term = 1 / np.expm1(np.diff(edges))[labels]
    edge_grad = np.bincount(labels, prob_below + gap_term, len(edges))
    edge_grad -= np.bincount(labels + 1, prob_above + gap_term, len(edges))
    suffix_sums = np.cumsum(edge_grad[-2:0:-1])[::-1]
    return prob_above - prob_below, suffix_sums * np.append(1, np.exp(cuts[1:]))


def _cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(cuts[0], np.exp(cuts[1:])))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _build_score_column(
    spark: SparkSession, model: QualityModel, min_grade: float
) -> Column:
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = pa.struct(
        {"expected_grade": pa.float64(), "tail_probability": pa.float64()}
    )

    @F.arrow_udf("expected_grade double, tail_probability double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.judge(text.as_py(), min_grade) for text in texts],
            result_type,
        )

    return score_texts(to_utf8_bytes())
