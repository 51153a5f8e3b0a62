"""Tests for maximal-scoring segments (against brute force) and toxic passage detection."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladlework.llm.blocks import TextBlock
from ladlework.llm.segments import maximal_segments
from ladlework.llm.toxicity import find_passages, fit_toxicity_model, score_toxicity
from tests.llm.samples import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    apply_random_edits,
    add_insults,
    prose,
    table,
    words,
)

LABELS_SCHEMA = "doc_id bigint, label int"
DUPLICATED_TEXT = words(random.Random(5), 150)


def corpus(seed):
    """Generate (doc_id, text) rows, with toxic text for IDs divisible by eight."""
    rng = random.Random(seed)
    texts = (prose(rng, rng.randint(30, 300)) for _ in range(400))
    return [
        (doc_id, text if doc_id % 8 else add_insults(rng, text))
        for doc_id, text in enumerate(texts)
    ]


def fit_model(spark):
    """Fit a model on a corpus where a third of the rows are near-duplicates of one toxic text."""
    rng = random.Random(3)
    near_duplicates = [
        (800 + 8 * n, " ".join(apply_random_edits(rng, DUPLICATED_TEXT + INSULTS, 1)))
        for n in range(200)
    ]
    rows = corpus(1) + near_duplicates
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (9001, 0),
        (9007, 0),
        (None, 1),
    ]
    return fit_toxicity_model(
        table(spark, rows + EDGE_CASE_ROWS), table(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark)


def find_maximal_segments(scores, low, high):
    spans = [(first, last) for first in range(low, high) for last in range(first, high)]
    candidates = [
        (-sum(scores[first : last + 1]), last - first, first, last)
        for first, last in spans
    ]
    negated_score, _, first, last = min(candidates, default=(0, 0, 0, 0))
    if negated_score >= 0:
        return []
    left_segments = find_maximal_segments(scores, low, first)
    return [
        *left_segments,
        (first, last),
        *find_maximal_segments(scores, last + 1, high),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(itertools.accumulate(scores, initial=0))
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    actual = [
        (segment.first, segment.last) for segment in maximal_segments(positive_steps)
    ]
    assert actual == find_maximal_segments(scores, 0, len(scores))


def test_classifies_unseen_documents_accurately(spark, model):
    rows = score_toxicity(table(spark, corpus(2)), model).collect()
    assert np.mean([row.predicted == (row.doc_id % 8 == 0) for row in rows]) >= 0.99
    assert all(row.predicted == (row.score >= 0.5) for row in rows)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    # The insults are synthetic test data.
    first = "Numbskull, nincompoop and blockhead"
    second = "BLOCKHEAD numbskull"
    text = f"😀 {LONG_TEXT} {first}. {LONG_TEXT} {second}!"
    row = score_toxicity(table(spark, [(1, text)]), model).first()
    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.passages[0].p_value < row.passages[1].p_value <= 0.05


def test_insult_repeated_across_long_text_increases_score(spark, model, draw):
    chunks = [prose(draw, 39) for _ in range(50)]
    texts = [f"{INSULTS[0]} {' '.join(chunks)}", f" {INSULTS[0]} ".join(chunks)]
    single, repeated = sorted(
        score_toxicity(table(spark, enumerate(texts)), model).collect()
    )
    assert repeated.passages[-1].end > 0.9 * len(repeated.text)
    assert repeated.predicted == 1 and repeated.score > single.score


def test_nearby_repeats_have_diminishing_weight(model):
    block = TextBlock([" ".join(INSULTS[:1] * count) for count in (1, 2, 3)])
    scans = find_passages(model.word_scores, block).to_pylist()
    log_odds = [scan["passages"][0]["log_odds"] for scan in scans]
    assert np.diff(log_odds) == pytest.approx([log_odds[0] / 2, log_odds[0] / 3])


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(spark, model):
    assert (
        score_toxicity(table(spark, [(1, " ".join(DUPLICATED_TEXT))]), model)
        .first()
        .predicted
        == 0
    )


def test_edge_case_rows_are_not_flagged(odd_documents, model):
    scored_df = score_toxicity(odd_documents, model)
    assert_columns_preserved(scored_df, "score", "predicted", "passages")
    rows = scored_df.collect()
    assert [(row.predicted, row.passages) for row in rows] == [(0, [])] * len(
        EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 for row in rows)


@pytest.mark.parametrize(
    "labels", [[], [(9005, 1), (9007, 1)]], ids=["no labels", "all toxic"]
)
def test_predicts_non_toxic_unless_trained_on_both_classes(
    spark, no_documents, odd_documents, labels
):
    untrained = fit_toxicity_model(odd_documents, table(spark, labels, LABELS_SCHEMA))
    assert {
        row.predicted for row in score_toxicity(odd_documents, untrained).collect()
    } == {0}
    assert score_toxicity(no_documents, untrained).collect() == []


@pytest.mark.usefixtures("nothing_is_small")
def test_model_is_identical_when_labels_are_too_large_to_broadcast(spark, model):
    refitted = fit_model(spark)
    assert np.array_equal(refitted.word_scores, model.word_scores)
    assert refitted.chance == model.chance
    assert (refitted.intercept, refitted.slope) == (model.intercept, model.slope)
