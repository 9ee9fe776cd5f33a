"""Tests for document quality grading with ordinal regression."""

import numpy as np
import pytest

from fundloom.llm import plans
from fundloom.llm.quality_grades import (
    GOOD,
    POOR,
    TOXIC,
    fit_cumulative_link,
    fit_grade_model,
    grade_documents,
    ratings_from_labels,
)
from tests.helpers import make_df
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose

RATINGS_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((40_000, 3)) < 0.25
    latent_scores = features @ [2.5, -2.5, 0] + rng.logistic(size=len(features))
    grades = 10 * np.searchsorted([-1.5, 0, 2], latent_scores)
    offsets = np.append(0, np.cumsum(features.sum(axis=1)))
    model = fit_cumulative_link(np.nonzero(features)[1], offsets, grades)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.thresholds == pytest.approx([-1.5, 0, 2], abs=0.07)
    assert model.weights[:3] == pytest.approx([2.5, -2.5, 0], abs=0.07)


def test_maps_labels_to_grades(spark):
    rows = [
        (0, 1, 0),
        (1, 0, 0),
        (2, 1, 1),
        (3, None, 1),
        (4, 0, None),
        (5, 1, None),
        (6, None, 0),
    ]
    ratings = ratings_from_labels(
        make_df(spark, "doc_id long, quality int, toxic int", rows)
    )
    assert [row.grade for row in ratings.collect()] == [
        GOOD,
        POOR,
        TOXIC,
        TOXIC,
        POOR,
        None,
        None,
    ]


def test_grades_edge_cases_and_detects_toxic_word_at_end_of_long_text(spark):
    # "zorkish" is a made-up placeholder for a toxic word.
    transforms = {TOXIC: lambda text: f"{text} zorkish", POOR: str.upper, GOOD: str}
    train_df = documents(
        spark, [(n, transforms[n % 3](prose(n, 40))) for n in range(90)]
    )
    model = fit_grade_model(
        train_df, make_df(spark, RATINGS_SCHEMA, [(n, n % 3) for n in range(90)])
    )
    rows = [
        *EDGE_CASE_ROWS,
        (8, EDGE_CASE_ROWS[3][1] + " Zorkish!"),
        (9, prose("loud", 50).upper()),
    ]
    actual = grade_documents(documents(spark, rows, "kept", "grade"), model).collect()
    assert actual[0].__fields__[2:] == [
        "grade",
        "expected_grade",
        "tail_probability",
        "kept",
    ]
    assert len(actual) == len(rows) and actual[0][3:] == actual[1][3:] == actual[2][3:]
    assert all(
        0 <= row.tail_probability <= row.expected_grade / 2 <= 1 for row in actual
    )
    predictions = {row.doc_id: (round(row.expected_grade), row.kept) for row in actual}
    assert [predictions[n] for n in (4, 8, 9)] == [
        (GOOD, True),
        (TOXIC, False),
        (POOR, False),
    ]
    assert grade_documents(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("ratings", "verdict"), [([], (None, None, True)), ([(1, POOR)], (1.0, 0.0, False))]
)
def test_handles_empty_or_single_class_training_data(spark, ratings, verdict):
    docs = documents(spark, [(1, "some words")])
    model = fit_grade_model(docs, make_df(spark, RATINGS_SCHEMA, ratings))
    assert grade_documents(docs, model).first()[2:] == verdict


def test_accuracy_on_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ratings = ratings_from_labels(spark.read.parquet(f"{tables}/labels.parquet"))
    model = fit_grade_model(docs, ratings.filter("doc_id % 4 > 0"))
    held_out_df = grade_documents(
        docs.join(ratings.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    assert (
        held_out_df.selectExpr(f"avg(int(kept = (grade = {GOOD})))").first()[0] >= 0.95
    )
    assert (
        plans.predict_quality_grades(spark, tables).filter("kept IS NOT NULL").count()
        == docs.count()
    )


def test_toxic_documents_are_dropped_in_every_language(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ratings = ratings_from_labels(spark.read.parquet(f"{tables}/labels.parquet"))
    graded_df = grade_documents(
        docs.join(ratings, "doc_id"), fit_grade_model(docs, ratings)
    )
    predictions = graded_df.select("lang", "grade", "kept").collect()
    for lang in ("de", "en", "es", "fr"):
        lang_rows = [row for row in predictions if row.lang == lang]
        assert {row.kept for row in lang_rows if row.grade == TOXIC} == {False}
        assert {row.kept for row in lang_rows if row.grade == GOOD} == {True}


def test_model_fit_on_small_sample_detects_rare_toxic_word_in_unseen_text(spark):
    # "zorkish" is a made-up placeholder for a toxic word.
    docs = documents(
        spark, [(n, prose(n, 20) + " zorkish" * (n < 4)) for n in range(1000)]
    )
    ratings = make_df(
        spark, RATINGS_SCHEMA, [(n, TOXIC if n < 4 else GOOD) for n in range(1000)]
    )
    model = fit_grade_model(docs, ratings, max_examples=100)
    unseen_df = documents(
        spark, [(n, prose(("new", n), 20) + " zorkish" * (n % 2)) for n in range(8)]
    )
    assert [
        row.kept for row in sorted(grade_documents(unseen_df, model).collect())
    ] == [1, 0] * 4
