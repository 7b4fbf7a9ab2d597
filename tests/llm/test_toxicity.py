"""Test the toxicity classifier on held-out documents and edge cases."""

import numpy as np
import pytest

from epitally.llm import queries
from epitally.llm.toxicity import fit_toxicity_model, score_toxicity
from epitally.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir

# A made-up insult.
TOXIC_WORD = "Snarfblat"
RECORDS = [
    (i, f"{random_text(i, 30)} {TOXIC_WORD * (i % 5 == 0)} {random_text(-i, 9)}")
    for i in range(200)
]
TOXICITY_LABELS = [(i, int(i % 5 == 0)) for i in range(200)]


def make_labels_df(spark, labels):
    return with_conflicting_columns(
        create_local_df(spark, labels, "doc_id bigint, toxic int")
    )


def predict_scores(spark, model, *texts):
    scored_df = score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (9001, 0),
        (9002, 1),
        (9007, 0),
        (9007, 0),
        (9008, None),
        (None, 1),
        (-5, 7),
        (777, 1),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, RECORDS + EDGE_CASE_ROWS),
        make_labels_df(spark, TOXICITY_LABELS + edge_case_labels),
    )


def test_detects_toxic_word_regardless_of_case_and_punctuation(spark, model):
    text = random_text(999, 40)
    clean_score, *toxic_scores = predict_scores(
        spark, model, text, f"{text} {TOXIC_WORD}", f"{TOXIC_WORD.upper()}!!! {text}"
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_scoring_does_not_truncate_long_text(spark, model):
    text = random_text(998, 150_000)
    clean_score, toxic_score = predict_scores(
        spark, model, text, text + f" {TOXIC_WORD}" * 200
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_all_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == docs_df.columns
    assert to_multiset(
        scored_df.filter("score BETWEEN 0 AND 1").select("doc_id", "text")
    ) == to_multiset(EDGE_CASE_ROWS)
    assert len(set(predict_scores(spark, model, None, "", " \n"))) == 1
    assert predict_scores(spark, model) == []


def test_training_deduplicates_texts(spark):
    duplicate_ids = range(1000, 1500)
    docs_df = make_documents_df(
        spark, RECORDS + [(i, RECORDS[0][1]) for i in duplicate_ids]
    )
    baseline_model = fit_toxicity_model(docs_df, make_labels_df(spark, TOXICITY_LABELS))
    model_with_duplicates = fit_toxicity_model(
        docs_df,
        make_labels_df(spark, TOXICITY_LABELS + [(i, 1) for i in duplicate_ids]),
    )
    assert np.array_equal(baseline_model.buckets, model_with_duplicates.buckets)
    assert np.allclose(baseline_model.weights, model_with_duplicates.weights, atol=1e-4)


@pytest.mark.parametrize(
    "marks, is_toxic", [([], False), ([(1, 0)], False), (TOXICITY_LABELS[::5], True)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, is_toxic):
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, RECORDS), make_labels_df(spark, marks)
    )
    toxic_word_score, null_text_score = predict_scores(
        spark, fitted_model, TOXIC_WORD, None
    )
    assert toxic_word_score == null_text_score
    assert (toxic_word_score >= 0.5) == is_toxic


def test_held_out_recall_and_precision_are_at_least_90_percent(spark):
    true_labels = dict(sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    predictions = (
        queries.toxicity_scores(spark, get_data_dir("sf0.1"))
        .filter("held_out")
        .collect()
    )
    confusion_matrix = to_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
