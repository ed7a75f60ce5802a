import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, empty_documents_df, prose
from tillbook.llm.quality import (
    fit_ordinal_regression,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    extract_text_features,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def graded_text(n: int) -> str:
    """Generate synthetic text whose quality falls from grade 5 to grade 1 as ``n % 4`` increases."""
    text = prose(n, 40 + n % 50)
    spam = f"buy now {text}"
    return [f"{text} theorem", text, spam, spam.replace(" ", "!! ")][n % 4]


def grade_for_doc(n: int) -> int:
    return (5, 3, 2, 1)[n % 4]


def test_ordinal_regression_recovers_known_parameters():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 6)) < 0.4
    weights = np.array([2, -1.5, 1, 0, 0, -0.5])
    thresholds = np.array([-1, 0.5, 2])
    ratings = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal_regression(
        [np.flatnonzero(row) for row in features], ratings, penalty=0.001
    )
    assert model.weights[:6] == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)


def test_single_rare_toxic_word_causes_rejection():
    # The toxic words and junk texts are synthetic.
    toxic_words = [f"{letter}grumph" for letter in "bcdfghjklm"]
    good_texts = [prose(n, 80) for n in range(300)]
    junk_texts = [prose(300 + n, 80).replace(" ", " | ") for n in range(40)]
    toxic_texts = [
        " ".join([prose(400 + n, 80), *toxic_words[n % 10 :][: 1 + n % 3]])
        for n in range(40)
    ]
    features = [
        extract_text_features(text.encode())
        for text in (*toxic_texts, *junk_texts, *good_texts)
    ]
    model = fit_ordinal_regression(
        features, np.repeat([0, 1, 2], [40, 40, 300]), penalty=0.05
    )
    for n, toxic_word in enumerate(toxic_words):
        unseen_text = prose(1000 + n, 80)
        assert model.judge(unseen_text.encode(), min_grade=2)[1] > 0.5
        assert model.judge(f"{unseen_text} {toxic_word}".encode(), min_grade=2)[1] < 0.5


def test_predicts_held_out_grades_and_handles_edge_case_rows(spark):
    texts = [*map(graded_text, range(800)), *EDGE_CASE_TEXTS, graded_text(0)]
    docs = documents(spark, texts, [*range(len(texts) - 1), 0])
    ratings = [
        *[(n, grade_for_doc(n)) for n in range(500)],
        (0, 5),
        (1, None),
        (None, 3),
        (9999, 1),
    ]
    model = fit_quality_model(
        docs, spark.createDataFrame(ratings, RATINGS_SCHEMA), max_examples=400
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )

    rows = score_quality(docs, model, min_grade=3).collect()
    assert len(rows) == len(texts)
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1 for row in rows
    )
    assert {row.expected_grade for row in rows if 800 <= row.doc_id < 804} == {1}
    held_out = [row for row in rows if 500 <= row.doc_id < 800]
    assert (
        np.mean(
            [abs(row.expected_grade - grade_for_doc(row.doc_id)) for row in held_out]
        )
        < 0.2
    )
    assert all(
        (row.tail_probability > 0.5) == (grade_for_doc(row.doc_id) >= 3)
        for row in held_out
    )

    filtered_df = filter_by_quality(docs, model, min_grade=3)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        row.doc_id for row in rows if row.tail_probability >= 0.5
    )


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (0, None, 1.0)), ([(0, 1)], (0, 1.0, 0.0))]
)
def test_handles_fewer_than_two_grades_and_empty_input(spark, rated, expected):
    docs = documents(spark, ["some text"])
    model = fit_quality_model(docs, spark.createDataFrame(rated, RATINGS_SCHEMA))
    assert score_quality(docs, model, min_grade=2).collect() == [expected]
    assert score_quality(empty_documents_df(spark), model, min_grade=2).collect() == []
