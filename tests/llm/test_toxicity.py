"""Tests for toxicity scoring with positive-unlabelled (PU) learning. The insults here are synthetic."""

import numpy as np
import pytest

from footfall.llm import pu_learning, queries
from footfall.llm.toxicity import TrainingConfig, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.tables import load, collect_objects, rows, sample_dir


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents, every fifth with one of three insults, and half of those as labelled positives."""
    texts = [
        (100 + n, generate_text(n, 30) + (n % 5 == 0) * f" Zorbu{n % 3}!")
        for n in range(600)
    ]
    docs_df = with_clashing_columns(make_documents(spark, [*texts, *EDGE_CASE_ROWS]))
    return docs_df, docs_df.filter("doc_id % 10 = 0 AND doc_id > 0 OR doc_id IS NULL")


def score_texts(spark, model, texts):
    return np.ravel(
        rows(make_documents(spark, enumerate(texts)).select(model.score("text")))
    )


def test_held_out_precision_and_recall_exceed_90_percent(spark):
    data_dir = sample_dir("sf0.1")
    labels = {label.doc_id: label.toxic for label in load(data_dir, "labels")}

    scored_rows = collect_objects(queries.toxicity_scores(spark, data_dir))

    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    label_pairs = np.array([(labels[row.doc_id], row.predicted) for row in held_out])
    assert len(scored_rows) == len(load(data_dir, "documents"))
    assert (label_pairs.all(axis=1).sum() / label_pairs.sum(axis=0)).min() > 0.9


def test_detects_single_insult_anywhere_in_text(spark, corpus):
    model = fit_toxicity(*corpus, prior=0.2)

    scores = score_texts(
        spark,
        model,
        [
            "zorbu1",
            generate_text(-1, 50_000) + " *ZORBU2*",
            generate_text(-2),
            "",
            None,
        ],
    )

    assert (scores >= 0.5).tolist() == [True, True, False, False, False]
    assert 0 < scores[3] == scores[4] == scores.min()


def test_fit_respects_limits_and_is_independent_of_partitioning(corpus):
    docs_df, positives_df = corpus
    config = TrainingConfig(max_positives=40, max_unlabelled=300, max_terms=1)

    model = fit_toxicity(docs_df, positives_df, 0.2, config)

    assert [term[:5] for term in model.weights] == ["zorbu"]
    assert (
        fit_toxicity(
            docs_df.repartition(3), positives_df.union(positives_df), 0.2, config
        )
        == model
    )


def test_scores_fall_back_to_prior_without_training_signal(spark):
    docs_df = make_documents(spark, [(1, None), (2, "")])

    for train_df, positives_df in [
        (docs_df, docs_df),
        (docs_df, docs_df.limit(0)),
        (docs_df.limit(0), docs_df),
    ]:
        model = fit_toxicity(train_df, positives_df, prior=0.1)

        assert score_texts(spark, model, ["words", None]) == pytest.approx([0.1, 0.1])


def test_pu_risk_gradient_matches_supervised_gradient():
    margins = np.array([2.0, 0.5, -1.0, 0.3, -2.0])
    labels = np.array([1, 1, 0, 0, 0])
    is_positive = np.arange(7) < 2

    gradients = pu_learning.risk_gradient(
        np.append(margins[:2], margins), is_positive, prior=0.4
    )

    doc_gradients = gradients[2:] + np.append(gradients[:2], [0, 0, 0])
    probabilities = pu_learning.sigmoid(margins)
    assert doc_gradients == pytest.approx(
        (1 - 2 * labels) * probabilities * (1 - probabilities) / 5
    )


def test_gradient_corrects_negative_risk_estimate():
    overfit_margins = np.array([9.0, -9.0, -9.0])

    gradients = pu_learning.risk_gradient(
        overfit_margins, np.array([True, False, False]), prior=0.3
    )

    assert gradients[0] > 0
