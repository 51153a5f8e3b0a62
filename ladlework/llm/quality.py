"""Text quality classification with gradient-boosted trees over document-level statistics."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladlework.llm.blocks import (
    BLOCK_TEXTS,
    CharClass,
    TextBlock,
    Words,
    offsets_to_group_ids,
)
from ladlework.llm.boosting import BoostingParams, GradientBoostedTrees, fit_forest
from ladlework.llm.columns import with_struct_fields
from ladlework.llm.workers import to_list_array, make_text_udf, to_struct_array

STATISTICS = (
    *(f"{char_class.name.lower()}_share" for char_class in CharClass),
    "chars",
    "words",
    "chars_per_word",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "repeated_line_share",
)

_SHORT_WORD_CHARS = 3
_LONG_WORD_CHARS = 15
_PHRASE_WORDS = 5
_TEXT_BITS = np.uint64((BLOCK_TEXTS - 1).bit_length())
_HASH_BITS = np.uint64(64) - _TEXT_BITS


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> GradientBoostedTrees:
    """Train a quality classifier on the labelled subset of `documents` (`doc_id`, `text`).

    `labels` (`doc_id`, `label`) holds at most one label per document. Up to `max_examples` labelled
    documents are sampled by a hash of their id, and only their features are collected to the
    driver, not their text. Examples are deduplicated by id. If there are no examples, the model
    scores every text 0.5.
    """
    sampled_labels = (
        labels.join(documents.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    statistics_udf = make_text_udf(
        documents.sparkSession, _statistics_as_lists, "array<double>"
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", statistics_udf("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(STATISTICS)),
        examples["label"].to_numpy(),
        boosting_params,
    )


def score_quality(
    documents: DataFrame, model: GradientBoostedTrees, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (probability of high quality) and `predicted` (1 if `score >= threshold`).

    The score depends only on the text, so duplicates get the same score and no shuffle is needed.
    Null text is scored as empty text, whose statistics are all zero. Long texts are not truncated.
    Empty input returns no rows, and input columns with the same names as the outputs are replaced.
    """
    score_fn = functools.partial(_score_block, model, threshold)
    score_udf = make_text_udf(
        documents.sparkSession, score_fn, "score double, predicted int"
    )
    return with_struct_fields(documents, score_udf("text"))


def text_statistics(block: TextBlock) -> np.ndarray:
    """Compute one row of `STATISTICS` per text, splitting words on whitespace."""
    char_count = np.diff(block.offsets) - 1
    bin_ids = offsets_to_group_ids(block.offsets) * len(CharClass) + block.kinds
    class_counts = np.bincount(bin_ids, minlength=len(block) * len(CharClass)).reshape(
        -1, len(CharClass)
    )
    class_counts[:, CharClass.SPACE] -= 1

    words = block.split(block.lower_case, block.kinds != CharClass.SPACE)
    lines = block.split(block.chars, block.chars != ord("\n"))
    word_count = np.diff(words.offsets)
    line_count = np.diff(lines.offsets)
    word_lengths = words.ends - words.starts
    equals_next_word = (words.hashes == np.roll(words.hashes, -1)) & (
        words.remaining > 1
    )
    repeated_word_count, top_word_count = _ngram_repetition_counts(words, 1)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(block))

    ratios = [
        *((count, char_count) for count in class_counts.T),
        (char_count, 1),
        (word_count, 1),
        (sum_per_text(word_lengths), word_count),
        (word_count, line_count),
        (sum_per_text(word_lengths <= _SHORT_WORD_CHARS), word_count),
        (sum_per_text(word_lengths >= _LONG_WORD_CHARS), word_count),
        (sum_per_text(equals_next_word), word_count),
        (top_word_count, word_count),
        (repeated_word_count, word_count),
        (_ngram_repetition_counts(words, 2)[0], word_count),
        (_ngram_repetition_counts(words, _PHRASE_WORDS)[0], word_count),
        (_ngram_repetition_counts(lines, 1)[0], line_count),
    ]
    return np.column_stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in ratios]
    )


def _ngram_repetition_counts(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of n-grams repeating an earlier one and the top n-gram count."""
    keys = (
        words.owners.astype(np.uint64) << _HASH_BITS | words.run_hashes(n) >> _TEXT_BITS
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_indices = (keys >> _HASH_BITS).astype(np.intp)
    max_counts = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    return np.bincount(text_indices, counts - 1, len(max_counts)), max_counts


def _statistics_as_lists(block: TextBlock) -> pa.Array:
    return to_list_array(
        np.arange(len(block) + 1) * len(STATISTICS), text_statistics(block).ravel()
    )


def _score_block(
    model: GradientBoostedTrees, threshold: float, block: TextBlock
) -> pa.Array:
    scores = model.probabilities(text_statistics(block))
    return to_struct_array(
        score=scores, predicted=(scores >= threshold).astype(np.int32)
    )
