"""Tests for lexicon IDF against reference counts, and for fingerprint invariance and sensitivity."""

import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ladlework.llm.fingerprints import (
    build_lexicon,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.samples import EDGE_CASE_ROWS, apply_random_edits, table, words
from tests.support.compare import assert_same_rows
from tests.support.plans import only_scalable_steps

TEXTS = [words(random.Random(seed), 400) for seed in range(60)]
MIN_IDF, MAX_IDF = 1.5, 3.5


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(map(" ".join, TEXTS)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def lexicon(spark, rows):
    return build_lexicon(table(spark, rows), MIN_IDF, MAX_IDF)


@pytest.fixture
def prints_of(spark, lexicon):
    def collect_fingerprints(texts):
        documents = table(spark, enumerate(map(" ".join, texts)))
        with only_scalable_steps(spark):
            return sorted(fingerprint(documents, lexicon).collect())

    return collect_fingerprints


def test_lexicon_applies_idf_thresholds(rows, lexicon):
    tokenized = [tuple(re.findall(r"\w+", (text or "").lower())) for _, text in rows]
    distinct_texts = set(tokenized)
    term_sets = map(set, distinct_texts)
    idfs = [
        (term, math.log(len(distinct_texts) / n))
        for term, n in Counter(itertools.chain(*term_sets)).items()
    ]
    doc_freq = Counter(itertools.chain(*map(set, tokenized)))
    expected_idfs = [
        (term, idf)
        for term, idf in idfs
        if min(idf, math.log(len(rows) / doc_freq[term])) <= MAX_IDF
    ]
    assert_same_rows(
        lexicon, [(term, idf, idf < MIN_IDF) for term, idf in expected_idfs]
    )


def test_fingerprint_depends_only_on_set_of_lexicon_terms(prints_of, lexicon):
    lexicon_terms = {row.term for row in lexicon.collect() if not row.common}
    matched_terms = sorted(lexicon_terms.intersection(TEXTS[0]))
    reformatted = [f"{word.upper()}!" for word in reversed(TEXTS[0] * 2)] + ["unheard"]
    original, *equivalent, different = prints_of(
        [TEXTS[0], matched_terms, reformatted, matched_terms[1:]]
    )
    assert [row.fingerprint for row in equivalent] == [original.fingerprint] * 2
    assert different.signatures[0] != original.signatures[0]


@pytest.mark.usefixtures("nothing_is_small")
def test_subset_signatures_match_near_duplicates_without_false_positives(
    prints_of, draw
):
    fingerprints = prints_of(
        [*TEXTS, *(apply_random_edits(draw, text, 12) for text in TEXTS)]
    )
    pairs = list(itertools.combinations(fingerprints, 2))
    matched_pairs = [
        (a.doc_id, b.doc_id) for a, b in pairs if set(a.signatures) & set(b.signatures)
    ]
    assert all(b == a + len(TEXTS) for a, b in matched_pairs) and len(
        matched_pairs
    ) >= 0.95 * len(TEXTS)
    assert sum(a.signatures[0] == b.signatures[0] for a, b in pairs) < 0.5 * len(TEXTS)


@pytest.mark.parametrize("length", [30, 300, 3000])
def test_half_overlap_scores_higher_than_unrelated_text_at_any_length(spark, length):
    texts = [[f"t{text}w{word}" for word in range(length)] for text in range(40)]
    spliced_texts = [
        a[: length // 2] + b[: length // 2] for a, b in itertools.pairwise(texts)
    ]
    documents = table(spark, enumerate(map(" ".join, texts + spliced_texts)))
    fingerprints = [
        row[1]
        for row in sorted(fingerprint(documents, build_lexicon(documents)).collect())
    ]
    triples = zip(fingerprints, fingerprints[len(texts) :], fingerprints[1:])
    comparisons = table(
        spark, triples, "own string, half string, stranger string"
    ).select(
        fingerprint_similarity("own", "half")
        > fingerprint_similarity("own", "stranger")
    )
    assert sum(is_higher for (is_higher,) in comparisons.collect()) >= 0.8 * len(
        spliced_texts
    )


def test_near_duplicates_match_when_they_form_a_third_of_corpus(spark, draw):
    original = words(draw, 200) + words(draw, 200, "de")
    copies = [
        [*apply_random_edits(draw, original, 1), f"serial{n}"]
        for n in range(len(TEXTS) // 2)
    ]
    documents = table(spark, enumerate(map(" ".join, TEXTS + copies)))
    lexicon = build_lexicon(documents)
    exclusive_terms = set(original).difference(*TEXTS)
    assert exclusive_terms and exclusive_terms <= {
        row.term for row in lexicon.filter("idf >= 2").collect()
    }
    pairs = itertools.combinations(sorted(fingerprint(documents, lexicon).collect()), 2)
    matched_pairs = [
        (a.doc_id, b.doc_id) for a, b in pairs if set(a.signatures) & set(b.signatures)
    ]
    assert matched_pairs == list(
        itertools.combinations(range(len(TEXTS), len(TEXTS + copies)), 2)
    )


def test_texts_without_terms_in_idf_range_match_their_near_duplicates(prints_of):
    doc_freq = Counter(term for text in TEXTS for term in sorted(set(text)))
    common = [term for term, _ in doc_freq.most_common(20)]
    rare = [f"unheard{number}" for number in range(200)]
    originals = [
        common[:10],
        common[10:],
        common[:5] + rare[:100],
        common[:5] + rare[100:],
    ]
    fingerprints = prints_of(
        [[*text, serial] for text in originals for serial in ("serial1", "serial2")]
    )
    pairs = itertools.combinations(fingerprints, 2)
    matched_pairs = [
        (a.doc_id, b.doc_id) for a, b in pairs if set(a.signatures) & set(b.signatures)
    ]
    assert matched_pairs == [(0, 1), (2, 3), (4, 5), (6, 7)]


def test_similarity_counts_hashes_present_in_either_fingerprint(spark):
    pairs = [("a-b--", "a-b--"), ("a-b-c-", "x-b--"), ("a---", "x---")]
    scores = spark.range(1).select(
        *[fingerprint_similarity(F.lit(a), F.lit(b)) for a, b in pairs]
    )
    assert tuple(scores.first()) == (1, 1 / 3, 0)


def test_edge_case_rows_match_only_exact_duplicates(odd_documents, lexicon):
    keyed_documents = odd_documents.withColumn("code", F.coalesce("text", F.lit("")))
    fingerprints = fingerprint(
        keyed_documents, lexicon, keys=["doc_id", "code"]
    ).collect()
    assert len(fingerprints) == len(set(EDGE_CASE_ROWS))
    for a, b in itertools.combinations(fingerprints, 2):
        shares_signature = bool(set(a.signatures) & set(b.signatures))
        assert (
            (a.fingerprint == b.fingerprint) == shares_signature == (a.code == b.code)
        )


def test_empty_table(no_documents):
    assert fingerprint(no_documents, build_lexicon(no_documents)).collect() == []
