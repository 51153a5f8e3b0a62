"""Tests for text statistics, gradient-boosted trees and quality scoring."""

import random

import numpy as np
import pytest

from ladlework.llm import quality
from ladlework.llm.blocks import TextBlock
from ladlework.llm.boosting import fit_forest, sigmoid
from ladlework.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SHORT_TEXT,
    assert_columns_preserved,
    junk,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def corpus(seed):
    """Generate (doc_id, text) rows, with junk text for IDs divisible by four."""
    rng = random.Random(seed)
    return [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(20, 200)))
        for doc_id in range(300)
    ]


def make_labels(rows):
    return [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows]


@pytest.fixture(scope="module")
def model(spark):
    labels = [*make_labels(corpus(1)), (9001, 0), (9007, 1), (None, 1), (123_456, 0)]
    return fit_quality_model(
        table(spark, corpus(1) + EDGE_CASE_ROWS), table(spark, labels, LABELS_SCHEMA)
    )


def test_text_statistics_match_hand_computed_values():
    null_stats, sample_stats, empty_stats = text_statistics(
        TextBlock([None, "Go go 42!\nGo go 42!", ""])
    )
    assert not null_stats.any() and not empty_stats.any()
    assert dict(zip(STATISTICS, sample_stats)) == pytest.approx(
        dict.fromkeys(STATISTICS, 0)
        | {"space_share": 5 / 19, "exclamation_share": 2 / 19, "digit_share": 4 / 19}
        | {"letter_share": 6 / 19, "capital_share": 2 / 19, "chars": 19, "words": 6}
        | {"chars_per_word": 14 / 6, "words_per_line": 3, "short_word_share": 1}
        | {
            "stutter_share": 2 / 6,
            "top_word_share": 4 / 6,
            "repeated_word_share": 4 / 6,
        }
        | {"repeated_pair_share": 2 / 6, "repeated_line_share": 1 / 2}
    )


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    rows = np.random.default_rng(0).random((3000, 4)).round(2)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(int)
    forest = fit_forest(rows[:2500], labels[:2500])
    probabilities = forest.probabilities(rows[2500:])
    assert ((probabilities > 0.5) == labels[2500:]).mean() > 0.98

    def predict_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    logits = [
        forest.base + sum(predict_tree(row, *tree) for tree in trees)
        for row in rows[2500:]
    ]
    assert np.allclose(probabilities, sigmoid(np.array(logits)))


def test_classifies_unseen_documents_accurately(spark, model):
    rows = score_quality(table(spark, corpus(2)), model).collect()
    assert np.mean([row.predicted == (row.doc_id % 4 > 0) for row in rows]) >= 0.98
    assert all(row.predicted == (row.score >= 0.3) for row in rows)


def test_scores_all_edge_case_rows(odd_documents, model):
    scored_df = score_quality(odd_documents, model)
    assert_columns_preserved(scored_df, "score", "predicted")
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    assert len({row.score for row in rows if row.text == SHORT_TEXT}) == 1
    assert [row.predicted for row in rows if row.doc_id == 9005] == [1]


def test_training_sample_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_forest", lambda rows, *_: len(rows))
    documents_df = table(spark, corpus(1) * 2)
    labels_df = table(spark, make_labels(corpus(1)), LABELS_SCHEMA)
    assert fit_quality_model(documents_df, labels_df, max_examples=25) == 25


def test_empty_tables(spark, no_documents, odd_documents):
    untrained = fit_quality_model(no_documents, table(spark, [], LABELS_SCHEMA))
    assert {row.score for row in score_quality(odd_documents, untrained).collect()} == {
        0.5
    }
    assert score_quality(no_documents, untrained).collect() == []
