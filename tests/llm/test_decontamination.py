"""Tests for benchmark matching against a dynamic programming edit distance reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladlework.llm.blocks import TextBlock
from ladlework.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    find_best_match_end,
    find_benchmark_items,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SHORT_TEXT,
    assert_columns_preserved,
    apply_random_edits,
    table,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def edit_distances_by_end_position(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def expected_matches(text, items, config):
    distances = [min(edit_distances_by_end_position(item, text)) for item in items]
    return [
        (i, distance)
        for i, distance in enumerate(distances)
        if distance <= config.budget(len(items[i]))
    ]


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = edit_distances_by_end_position(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("percent", [0, 20, 40])
def test_index_finds_all_matches_in_repetitive_texts(draw, percent):
    config = MatchConfig(error_percent=percent)
    items = [draw.choices("abc", k=draw.randint(8, 20)) for _ in range(15)]
    texts = [draw.choices("abc", k=draw.randrange(60)) for _ in range(60)] + items
    index = ItemIndex(list(enumerate(map(" ".join, items))), config)
    for text, matches in zip(
        texts, index.search(TextBlock([*map(" ".join, texts)])).to_pylist()
    ):
        actual = sorted((match["item_id"], match["distance"]) for match in matches)
        assert actual == expected_matches(text, items, config)


@pytest.mark.parametrize("index_chars", [10**6, 700], ids=["one part", "several parts"])
def test_finds_injected_items_within_edit_budget(spark, draw, index_chars):
    items = [words(draw, draw.randint(10, 70)) for _ in range(6)]
    texts = [
        words(draw, draw.randrange(30))
        + apply_random_edits(draw, item, num_edits)
        + words(draw, num_edits)
        for item in items
        for num_edits in (0, 1, len(item) // 5, len(item) // 4, len(item) // 2)
    ] + [items[0] + items[-1]]
    documents = table(spark, enumerate(map(" ".join, texts)))
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    rows = find_benchmark_items(documents, benchmark, index_chars=index_chars).collect()
    assert {row.contaminated for row in rows} == {True, False}
    for row in rows:
        expected = expected_matches(texts[row.doc_id], items, MatchConfig())
        assert [(match.item_id, match.distance) for match in row.matches] == expected
        assert row.contaminated == bool(expected)


def test_locates_match_ignoring_case_and_punctuation(spark):
    item = "What is the capital of the old kingdom by the sea?"
    passage = "WHAT is\nthe capital -- of the new kingdom, by the sea"
    text = f"😀 Quiz: {passage}!! Answers below."
    row = find_benchmark_items(
        table(spark, [(1, text)]), table(spark, [(7, item)], ITEMS_SCHEMA)
    ).first()
    ((item_id, distance, start, end, short, decisive),) = row.matches
    assert (item_id, distance, text[start:end], short, decisive) == (
        7,
        1,
        passage,
        False,
        True,
    )


def test_short_items_are_reported_inside_longer_texts(spark):
    # The questions are synthetic test data.
    seven_word_item = "which river runs through the old kingdom"
    three_word_item = "name the king"
    texts = [
        f"Quiz: {seven_word_item}? Go on.",
        f"Now {three_word_item} twice",
        three_word_item,
        seven_word_item.replace("old", "new"),
    ]
    benchmark = table(spark, [(7, seven_word_item), (3, three_word_item)], ITEMS_SCHEMA)
    rows = sorted(
        find_benchmark_items(table(spark, enumerate(texts)), benchmark).collect()
    )
    actual = [
        [(row.text[m.start : m.end], m.short) for m in row.matches] for row in rows
    ]
    assert actual == [
        [(seven_word_item, True)],
        [(three_word_item, True)],
        [(three_word_item, True)],
        [],
    ]
    assert [row.contaminated for row in rows] == [True, False, True, False]


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_documents):
    short_item = " ".join(SHORT_TEXT.split()[:3])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, short_item),
        (5, "12 34 46"),
        (6, LONG_TEXT),
    ]
    items += [(None, SHORT_TEXT), (7, SHORT_TEXT), (7, SHORT_TEXT)]
    result = find_benchmark_items(odd_documents, table(spark, items, ITEMS_SCHEMA))
    assert_columns_preserved(result, "contaminated", "matches")
    expected = {"12 + 34 = 46!": [5], LONG_TEXT: [6], SHORT_TEXT: [None, 4, 7]}
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert [match.item_id for match in row.matches] == expected.get(row.text, [])


@pytest.mark.usefixtures("nothing_is_small")
def test_large_benchmark_returns_same_matches_without_index(
    spark, odd_documents, monkeypatch
):
    items = [(1, None), (2, "?!"), (3, "12 34"), (4, LONG_TEXT), (None, SHORT_TEXT)]
    benchmark = table(
        spark,
        items + [(item_id, SHORT_TEXT) for item_id in range(10, 310)],
        ITEMS_SCHEMA,
    )

    def collect_results(**options):
        result = find_benchmark_items(odd_documents, benchmark, **options)
        return sorted(result.collect(), key=str)

    expected = collect_results()
    monkeypatch.delattr("ladlework.llm.decontamination.ItemIndex")
    assert collect_results(index_chars=30_000) == expected
    assert max(len(row.matches) for row in expected) == 301


def test_empty_tables(spark, odd_documents, no_documents):
    result = find_benchmark_items(odd_documents, table(spark, [], ITEMS_SCHEMA))
    assert [row.contaminated for row in result.collect()] == [False] * len(
        EDGE_CASE_ROWS
    )
    assert (
        find_benchmark_items(
            no_documents, table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
