"""Tests for the label model on simulated labeling functions and the classifier on held-out data. Insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tripatlas.llm import queries
from tripatlas.llm.label_model import LabelModel, sigmoid
from tripatlas.llm.lexicon_mining import mine_lexicons
from tripatlas.llm.linear import Sparse, fit_logistic
from tripatlas.llm.toxicity import ToxicityModel

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5, 0.05], [0.02, 0.05, 0.1, 0.2, 0.4]
    )
    votes = (rng.random(vote_probs.shape) < vote_probs)[:, [0, 1, 2, 3, 3, 3, 4]]
    polarity = np.array([True] * 6 + [False])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.zeros((len(patterns), 2)), polarity)
    expected_accuracies = (votes & (true_labels[:, None] == polarity)).sum(
        axis=0
    ) / votes.sum(axis=0)
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(expected_accuracies, abs=0.06)
    assert model.correlations[3, 4] > 0.99 > 0.1 > abs(model.correlations[0, 1])
    correlated_votes = np.array([[False, False, False, True, True, True, False]])
    assert model.posterior(correlated_votes) < 0.1


def test_logistic_regression_recovers_true_weights():
    dense = np.random.default_rng(1).normal(size=(500, 3))
    features = Sparse((500, 0), *np.zeros((3, 0), int)).beside(dense)
    weights = fit_logistic(features, sigmoid(dense @ [2, -1, 0]), np.full(3, 1e-6))
    assert weights == pytest.approx([2, -1, 0], abs=0.01)


def test_lexicon_mining_prefers_longest_tied_stem_then_selects_next_stem():
    terms = ["gru*", "grub*", "grubn*", "grubnit", "zan*", "the"]
    rows = [[3, 3, 3, n % 2, 1, 2] for n in range(20)] + [[0, 0, 0, 0, 0, 2]] * 200
    counts = Sparse((220, 0), *np.zeros((3, 0), int)).beside(np.array(rows))
    lexicons = mine_lexicons(
        terms, counts, (np.arange(220) < 20).astype(int), np.zeros(220, bool)
    )
    assert [np.compress(mask, terms).tolist() for mask in lexicons.values()] == [
        ["grubn*", "zan*"],
        [],
        [],
    ]


def test_held_out_documents_are_classified(spark, small_dir):
    labels = dict(read_table_rows(small_dir, "labels", ("doc_id", "toxic")))
    rows = queries.score_toxicity(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id for doc_id, _ in read_table_rows(small_dir)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    actual, predicted = np.array(
        [
            (labels[r.doc_id], r.predicted)
            for r in rows
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert predicted[actual == 1].mean() >= 0.7
    assert predicted[actual == 0].mean() <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    flipped_label_expr = (
        "if(crc32(CAST(doc_id AS STRING)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    weights = queries.train_toxicity_model(docs_df, tiny_dir).weights
    assert queries.train_toxicity_model(
        docs_df.repartition(5), str(tmp_path)
    ).weights == pytest.approx(weights)


def test_mined_stem_generalizes_to_unseen_words_and_edge_case_rows_are_kept(spark):
    clean_rows = [(n, generate_text(n)) for n in range(100, 400)] + EDGE_CASE_ROWS
    toxic_rows = [
        (
            n,
            f"{generate_text(n, 30)} grubn{generate_text(n, 1)} {generate_text(-n, 30)} grubn{generate_text(-n, 1)}",
        )
        for n in range(400, 460)
    ]
    labels = [(n, int(n >= 400)) for n in range(100, 460, 2)] + [
        (None, 1),
        (101, None),
        (400, 0),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, clean_rows + toxic_rows)
    model = ToxicityModel.train(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_rows=150
    )
    assert_rows(
        model.drop_toxic(docs_df, 0.7),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )
    assert (
        model.score_texts(pa.array([f"{generate_text(0, 5000)} Grubnesque GRUBNISH"]))
        > 0.7
    )


def test_classifier_trains_on_weak_supervision_alone(spark):
    insults = [
        "you stupid pathetic scum",
        "shut up, worthless idiot",
        "what a disgusting moron and loser",
    ]
    rows = [
        (n, f"{generate_text(n)} {insults[n % 3] if n % 10 == 0 else ''}")
        for n in range(400)
    ]
    model = ToxicityModel.train(
        make_documents_df(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert all(
        (row.score >= 0.7) == (row.doc_id % 10 == 0)
        for row in model.score(make_documents_df(spark, rows)).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "just words")]])
def test_model_trained_on_minimal_data_drops_no_rows(spark, rows):
    model = ToxicityModel.train(
        make_documents_df(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.drop_toxic(make_documents_df(spark, rows), 0.7).count() == len(rows)
