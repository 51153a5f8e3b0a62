"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladlework.llm.jaccard import crowds, index
from ladlework.llm.jaccard.families import FAMILY_SCHEMA, MAX_MEMBERS, Family
from ladlework.llm.jaccard.index import Posting, search_posting_list
from ladlework.llm.jaccard.join import JaccardJoin
from ladlework.llm.jaccard.shingles import JaccardSimilarity
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    apply_random_edits,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[i : i + width]) for i in starts)


class AllPairs:
    def __init__(self, rows, similarity):
        self.rows = rows
        self.sets = [shingles(text, similarity.width) for _, text in rows]
        self.links = [
            (i, j)
            for (i, a), (j, b) in itertools.combinations(enumerate(self.sets), 2)
            if (overlap := len(a & b))
            and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
        ]
        self.groups = list(range(len(rows)))
        for i, j in self.links:
            old, new = self.groups[i], self.groups[j]
            if old != new:
                self.groups = [new if group == old else group for group in self.groups]

    def first_id(self, keys, target_key):
        ids = [doc_id for (doc_id, _), key in zip(self.rows, keys) if key == target_key]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    def components(self):
        degrees = Counter(itertools.chain(*self.links))
        return [
            (
                doc_id,
                len(self.sets[i]),
                self.first_id(self.groups, self.groups[i]),
                degrees[i],
            )
            for i, (doc_id, _) in enumerate(self.rows)
        ]


def corpus(draw):
    """Generate near-duplicates around the threshold, a chain, a shared passage and templates."""
    texts = [words(draw, draw.randint(1, 80)) for _ in range(60)]
    for size, num_copies in [(40, 6), (90, 12), (300, 5), (120, 60)]:
        original = words(draw, size)
        texts += [
            apply_random_edits(draw, original, draw.randrange(size // 20))
            for _ in range(num_copies)
        ]
    source_words = words(draw, 300)
    passage = words(draw, 50)
    texts += [source_words[start : start + 74] for start in range(0, 220, 10)]
    texts += [words(draw, draw.randrange(40)) + passage for _ in range(40)]
    for size in (30, 75, 120):
        template = words(draw, size)
        slots = [(n, draw.choice([0, 9, 20])) for n in range(25)]
        texts += [
            template,
            *([*template[:pos], f"id{n}", *template[pos + 1 :]] for n, pos in slots),
        ]
    draw.shuffle(texts)
    edge_case_texts = [
        "One two",
        "ONE\x0b\ttwo\r\n",
        "one\xa0two",
        "École",
        "école",
        f"{LONG_TEXT} more",
    ]
    return [*enumerate([*map(" ".join, texts), *edge_case_texts], -20), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def expected():
    return AllPairs(corpus(random.Random(0)), JaccardSimilarity())


@pytest.fixture(scope="module")
def documents(spark, expected):
    return with_conflicting_columns(table(spark, expected.rows))


@pytest.fixture(scope="module")
def join(documents):
    return JaccardJoin(documents)


def test_components_and_link_counts(join, expected):
    assert_same_rows(join.components(), expected.components())


def test_links_between_distinct_shingle_sets(join, expected):
    pairs = {frozenset((expected.sets[i], expected.sets[j])) for i, j in expected.links}
    id_by_set = {
        shingle_set: expected.first_id(expected.sets, shingle_set)
        for shingle_set in expected.sets
    }
    distinct_set_pairs = [pair for pair in pairs if len(pair) == 2]
    links = [
        (*sorted((id_by_set[a], id_by_set[b])), len(a & b), len(a | b))
        for a, b in distinct_set_pairs
    ]
    assert any(4 * overlap == 3 * union for *_, overlap, union in links)
    assert_same_rows(join.links(), links)


def test_deduplication_keeps_one_unchanged_row_per_component(join, documents, expected):
    deduplicated = join.survivors()
    assert deduplicated.columns == documents.columns
    rows = [(row.doc_id, row.text) for row in deduplicated.collect()]
    assert set(rows) <= set(expected.rows)
    expected_ids = [
        expected.first_id(expected.groups, group) for group in set(expected.groups)
    ]
    assert Counter(doc_id for doc_id, _ in rows) == Counter(expected_ids)


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_groups_with_custom_similarity_tiling_and_no_broadcast(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(index, "TILE_ENTRIES", 4)
    original = words(draw, 40)
    texts = [
        apply_random_edits(draw, original, draw.randrange(6)) for _ in range(300)
    ] + [original] * 200
    texts += [draw.choices("abcde", k=draw.randint(1, 12)) for _ in range(200)]
    rows = list(enumerate(map(" ".join, texts)))
    similarity = JaccardSimilarity(width=2, percent=60)
    result = JaccardJoin(table(spark, rows), similarity).components()
    assert_same_rows(result, AllPairs(rows, similarity).components())


def test_templated_pages_collapse_to_one_set_before_candidate_generation(
    spark, draw, monkeypatch
):
    num_pages, set_counts = 6000, []

    def spy_candidate_pairs(families, similarity):
        set_counts.append(families.agg(F.sum(F.size("set_ids"))).first()[0])
        return index.candidate_pairs(families, similarity)

    monkeypatch.setattr(
        "ladlework.llm.jaccard.join.candidate_pairs", spy_candidate_pairs
    )
    text = F.format_string(
        " ".join([*words(draw, 30), "page-%d", *words(draw, 30)]), "doc_id"
    )
    result = JaccardJoin(
        spark.range(num_pages).toDF("doc_id").withColumn("text", text)
    ).components()
    assert_same_rows(
        result, [(doc_id, 57, 0, num_pages - 1) for doc_id in range(num_pages)]
    )
    assert set_counts == [1]


def generate_near_duplicates(draw, count):
    """Generate near-duplicates of one text, with each edit shared by many of them."""
    original = words(draw, 200)
    position_pairs = draw.sample(list(itertools.combinations(range(200), 2)), count)
    return [
        [("x" if i in positions else word) for i, word in enumerate(original)]
        for positions in position_pairs
    ]


def test_large_cluster_is_connected_without_all_pairs_comparison(
    spark, draw, monkeypatch
):
    recorded_counts = []

    def spy_candidate_pairs(families, similarity):
        pairs = index.candidate_pairs(families, similarity)
        recorded_counts.append((families.count(), pairs.count()))
        return pairs

    monkeypatch.setattr(
        "ladlework.llm.jaccard.join.candidate_pairs", spy_candidate_pairs
    )
    documents = table(
        spark, enumerate(map(" ".join, generate_near_duplicates(draw, 12_000)))
    )
    assert [row.doc_id for row in JaccardJoin(documents).survivors().collect()] == [0]
    [(num_families, num_pairs)] = recorded_counts
    assert num_families > crowds.FEW_FAMILIES and num_pairs < num_families


@pytest.mark.usefixtures("nothing_is_small")
def test_clustering_preserves_links_to_other_sets(spark, draw, monkeypatch):
    monkeypatch.setattr(crowds, "FEW_FAMILIES", 1)
    monkeypatch.setattr(index, "TILE_ENTRIES", 4)
    source_words = words(draw, 120)
    starts = draw.choices([0, 12, 24, 60, 70], k=500)
    texts = [
        apply_random_edits(draw, source_words[start : start + 40], draw.randrange(9))
        for start in starts
    ]
    rows = list(enumerate(map(" ".join, texts)))
    similarity = JaccardSimilarity(width=2, percent=58)
    reference = AllPairs(rows, similarity)
    expected_ids = [
        (reference.first_id(reference.groups, group),)
        for group in set(reference.groups)
    ]
    deduplicated = JaccardJoin(table(spark, rows), similarity).survivors()
    assert_same_rows(deduplicated.select("doc_id"), expected_ids)


def test_skips_only_pairs_within_largest_cluster_of_posting_list(spark, monkeypatch):
    monkeypatch.setattr(index, "TILE_ENTRIES", 3)
    cluster_ids = [7] * 8 + [9] * 3 + [None] * 4
    rows = [
        ([i], [1], list(range(20)), [[]], [[]], cluster_id)
        for i, cluster_id in enumerate(cluster_ids)
    ]
    result = index.candidate_pairs(
        table(spark, rows, f"{FAMILY_SCHEMA}, crowd bigint"), JaccardSimilarity()
    )
    pairs = itertools.combinations(range(len(cluster_ids)), 2)
    assert_same_rows(
        result, [(a, b) for a, b in pairs if not cluster_ids[a] == cluster_ids[b] == 7]
    )


def test_empty_table(no_documents):
    join = JaccardJoin(no_documents)
    assert (
        join.components().collect()
        == join.links().collect()
        == join.survivors().collect()
        == []
    )


def test_overlaps_derived_from_representatives_are_exact(draw):
    def build_family(min_value):
        pool = range(min_value, min_value + 30)
        sets = [
            np.array(sorted(draw.sample(pool, draw.randint(24, 30)))) for _ in range(12)
        ]
        family = Family.led_by(0, 1, sets[0])
        assert all(family.admit(0, 1, shingle_set) for shingle_set in sets[1:])
        return family, sets

    (left, left_sets), (right, right_sets) = build_family(0), build_family(7)
    expected_overlaps = [
        [len(np.intersect1d(a, b)) for b in right_sets] for a in left_sets
    ]
    assert left.overlaps(right).tolist() == expected_overlaps


def test_family_enforces_size_limit_and_rejects_dissimilar_sets():
    family = Family.led_by(0, 1, np.arange(20))
    assert not family.admit(1, 1, np.arange(10, 30))
    assert (
        sum(family.admit(n, 1, np.arange(19)) for n in range(2 * MAX_MEMBERS))
        == MAX_MEMBERS - 1
    )


def test_block_skipping_matches_brute_force_positional_filter(draw):
    sizes = [draw.randint(10, 25) for _ in range(200)]
    postings = [
        Posting(n, draw.randint(n * 3 // 4, n), i, 0) for i, n in enumerate(sizes)
    ]
    expected_pairs = [
        {a, b}
        for a, b in itertools.combinations(postings, 2)
        if 4 * (max_overlap := min(a.reach, b.reach))
        >= 3 * (a.size + b.size - max_overlap)
    ]
    actual_pairs = search_posting_list(postings, JaccardSimilarity())
    assert Counter(map(frozenset, actual_pairs)) == Counter(
        map(frozenset, expected_pairs)
    )
