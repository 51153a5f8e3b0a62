"""Tests for character n-grams, logistic regression, calibration and language identification."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladlework.llm.blocks import TextBlock
from ladlework.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from ladlework.llm.language import (
    fit_language_model,
    identify_languages,
    lowest_hashes_per_language,
    ngram_counts,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_preserved,
    prose,
    table,
)
from tests.support.compare import assert_same_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def corpus(seed, max_words):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=200)
    return [
        (i, prose(rng, rng.randint(4, max_words), x), x)
        for i, x in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(*row, "en") for row in EDGE_CASE_ROWS] + [
        (1, "no language", None),
        (2, None, "xx"),
    ]
    return fit_language_model(
        table(spark, corpus(1, 100) + edge_cases, LABELLED_SCHEMA)
    )


def test_ngram_counts_match_reference_and_ignore_adjacent_texts():
    texts = ["Abab, ab!", None, "é", "12", "x y", "a" * 9]
    text_indices, features, counts = ngram_counts(TextBlock(texts))
    for i, text in enumerate(texts):
        padded = " " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d]+", (text or "").lower())
        )
        ends = range(2, len(padded) + 1)
        ngrams = Counter(
            padded[end - n : end] for end in ends for n in range(1, 5) if n <= end
        )
        assert sorted(counts[text_indices == i]) == sorted(ngrams.values())
        assert list(features[text_indices == i]) == list(
            ngram_counts(TextBlock([text]))[1]
        )


def test_l1_penalty_zeroes_noise_feature_weights(draw):
    examples = [
        Example(
            np.array([label, draw.randrange(3, 300)]), np.ones(2, np.float32), label
        )
        for label in draw.choices(range(3), k=600)
    ]
    weights = Ftrl(l1=1.0).fit(examples, 300, 3)
    assert list(weights[:3].argmax(axis=1)) == [0, 1, 2]
    assert not weights[3:].any()
    assert Ftrl(l1=0.0).fit(examples, 300, 3)[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_lowest_hashes_are_exact_for_common_and_rare_languages(spark):
    lang = F.when(F.col("id") < 7, "de").when(F.col("id") < 500, "ru").otherwise("en")
    hashes_df = (
        spark.range(20_000)
        .select(lang, F.xxhash64(F.col("id") % 9000))
        .toDF("lang", "draw")
    )
    distinct_rows = sorted(set(hashes_df.collect()))
    expected = [
        (*row, rank)
        for language in SYLLABLES
        for rank, row in enumerate(
            [row for row in distinct_rows if row.lang == language][:50], 1
        )
    ]
    assert_same_rows(lowest_hashes_per_language(hashes_df, 50), expected)


def test_identifies_language_of_unseen_short_texts(spark, model):
    predictions = identify_languages(
        table(spark, corpus(2, 12), LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == ("de", "en", "ru")
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.99
    assert all(1 / 3 <= row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, model, draw):
    text = f"{prose(draw, 30, 'de')} {prose(draw, 30_000, 'ru')}"
    assert (
        identify_languages(table(spark, [(1, text)]), model).first().lang_pred == "ru"
    )


def test_only_texts_without_letters_are_undetermined(odd_documents, model):
    predictions_df = identify_languages(odd_documents, model)
    assert_columns_preserved(predictions_df, "lang_pred", "score")
    rows = predictions_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letters


def test_empty_tables(spark, no_documents, odd_documents):
    untrained = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_languages(odd_documents, untrained).select(
        "lang_pred", "score"
    )
    assert set(predictions_df.collect()) == {("und", 0.0)}
    assert identify_languages(no_documents, untrained).collect() == []
