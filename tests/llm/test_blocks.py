"""Tests for text block tokenization and the corpus train/holdout split."""

import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladlework.llm.blocks import TextBlock, iter_text_blocks
from ladlework.llm.corpus import held_out, read_table, training_labels
from ladlework.llm.workers import sanitize_utf8
from ladlework.sources.tables import InputError
from tests.llm.samples import table
from tests.support.compare import assert_same_rows


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("abAéÉ1 .\n漢")))
def test_word_counts_and_bigram_hashes_match_regex_tokenization(texts):
    tokenized = TextBlock(texts).words()
    expected = [re.findall("漢|[abé1]+", (text or "").lower()) for text in texts]
    bigrams = [tuple(words[i : i + 2]) for words in expected for i in range(len(words))]
    assert list(tokenized.offsets[1:] - tokenized.offsets[:-1]) == [
        len(words) for words in expected
    ]
    hashes = tokenized.run_hashes(2).tolist()
    assert len(set(bigrams)) == len(set(hashes)) == len(set(zip(bigrams, hashes)))


def test_block_size_is_limited_without_splitting_texts():
    texts = ["a" * 6, None, "b" * 4, "c", "d" * 30, ""]
    assert [block.texts for block in iter_text_blocks(texts, 10)] == [
        texts[:3],
        ["c"],
        [texts[4]],
        [""],
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The malformed text is synthetic test data.
    assert spark.range(1).select(sanitize_utf8(F.lit(b"a\xffb"))).first()[0] == "a�b"


def test_holdout_contains_one_fifth_of_ids_and_null_ids(spark):
    documents = table(spark, [(doc_id, "") for doc_id in [*range(-20, 20), None]])
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in range(-20, 20)
    ]
    assert_same_rows(documents.select("doc_id", held_out()), [*expected, (None, True)])


def test_training_labels_exclude_nulls_and_holdout_and_resolve_conflicts(spark):
    held_out_id = next(
        doc_id for doc_id in range(99) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    a, b, c, *_ = (
        doc_id for doc_id in range(99) if zlib.crc32(str(doc_id).encode()) % 5
    )
    rows = [
        (a, 0),
        (a, 0),
        (a, 1),
        (b, 0),
        (b, 1),
        (c, None),
        (None, 1),
        (held_out_id, 1),
    ]
    labels = table(spark, rows, "doc_id bigint, toxic int")
    assert_same_rows(training_labels(labels, "toxic"), [(a, 0), (b, 1)])


def test_read_table_raises_on_missing_required_column(spark, tmp_path):
    spark.range(1).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(InputError, match="documents lacks text"):
        read_table(spark, str(tmp_path), "documents")
