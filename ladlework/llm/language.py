"""Language identification by logistic regression on the TF-IDF of hashed character n-grams."""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladlework.llm.blocks import (
    CharClass,
    TextBlock,
    iter_text_blocks,
    sizes_to_offsets,
)
from ladlework.llm.columns import with_struct_fields
from ladlework.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from ladlework.llm.workers import (
    to_list_array,
    make_text_udf,
    prepare_workers,
    sanitize_utf8,
    to_struct_array,
)
from ladlework.operators.joins import skew_safe_join
from ladlework.operators.ranking import top_n_per_group
from ladlework.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
# Each language adds a megabyte to the model, which is broadcast.
MAX_LANGUAGES = 256

_NUM_FEATURES = 2**FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_CHARS = (12, 20, 32, 64)
_CALIBRATION_ONE_IN = 8


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with an IDF per hashed n-gram, weights per language and a softmax temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, block: TextBlock) -> pa.Array:
        """Return the most likely language of each text and its probability."""
        label_indices = np.full(len(block), len(self.languages))
        scores = np.zeros(len(block))
        if self.languages:
            text_indices, features, values = _tf_idf(self.idf, block)
            terms = (values * row.take(features) for row in self.weights)
            logits = [np.bincount(text_indices, term, len(block)) for term in terms]
            probabilities = softmax(np.column_stack(logits) / self.temperature)
            has_letters = np.array(
                [any(map(str.isalpha, text or "")) for text in block.texts], bool
            )
            label_indices[has_letters] = probabilities[has_letters].argmax(axis=1)
            scores[has_letters] = probabilities[has_letters].max(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            score=scores,
        )


def fit_language_model(
    documents: DataFrame,
    per_language: int = 800,
    max_examples: int = 5000,
    ftrl: Ftrl = Ftrl(),
) -> LanguageModel:
    """Fit a model on the documents (`doc_id`, `text`, `lang`) with non-null language and text.

    Document frequencies are computed over all of them. The weights are fitted on at most
    `per_language` documents per language and `max_examples` in total, sampled by id hash; rows with
    the same id and language count as one example. Each full text is augmented with a few short
    excerpts to improve accuracy on short inputs. One in eight documents is held out for temperature
    calibration.
    """
    labelled = documents.select(
        "doc_id", sanitize_utf8("text").alias("text"), F.col("lang").cast("string")
    ).dropna(subset=["text", "lang"])
    idf = _inverse_document_frequencies(labelled)
    tf_idf_udf = make_text_udf(
        documents.sparkSession,
        functools.partial(_tf_idf_vectors, idf),
        "features array<int>, values array<float>",
    )
    sample = (
        _stratified_sample(labelled, per_language, max_examples)
        .select(
            "lang", "rank", F.posexplode(_text_and_excerpts()).alias("part", "text")
        )
        .select("lang", "rank", "part", tf_idf_udf("text").alias("vector"))
        .toArrow()
    )
    languages = sorted(sample["lang"].unique().to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {len(languages)} values, but a model holds {MAX_LANGUAGES}"
        )
    training_set, calibration_set = [], []
    keys = zip(*(sample[name].to_pylist() for name in ("lang", "rank", "part")))
    for (lang, rank, _), row in sorted(
        zip(keys, sample["vector"]), key=lambda pair: pair[0]
    ):
        features, values = (
            row[name].values.to_numpy() for name in ("features", "values")
        )
        example = Example(features, values, languages.index(lang))
        (training_set if rank % _CALIBRATION_ONE_IN else calibration_set).append(
            example
        )

    weights = ftrl.fit(training_set, _NUM_FEATURES, len(languages))
    logits = np.array([x.values @ weights[x.features] for x in calibration_set], float)
    temperature = fit_temperature(logits, [x.label for x in calibration_set])
    return LanguageModel(
        tuple(languages), idf, np.ascontiguousarray(weights.T), temperature
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and `score`, its probability.

    Null texts and texts without letters get `und` and 0, as do all texts if the model is untrained.
    Ties go to the language that sorts first. Duplicates get the same prediction, and no shuffle is
    needed. Empty input gives empty output, and existing columns with the output names are replaced.
    """
    predict_udf = make_text_udf(
        documents.sparkSession, model.predict, "lang_pred string, score double"
    )
    return with_struct_fields(documents, predict_udf("text"))


def ngram_counts(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hashed n-gram) pairs and their counts.

    Each text is normalized to lowercase runs of letters, with one space before and after each run.
    """
    is_letter = block.kinds >= CharClass.LETTER
    positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    normalized = np.full(len(positions) + 1, ord(" "), np.uint32)
    np.copyto(
        normalized[1:],
        block.lower_case.take(positions),
        where=is_letter.take(positions),
    )
    offsets = np.searchsorted(positions, block.offsets)
    sizes = np.diff(offsets)
    text_bits = np.repeat(np.arange(len(block), dtype=np.uint32) << FEATURE_BITS, sizes)

    keys = []
    hashes = np.zeros(len(positions), np.uint32)
    in_bounds = np.ones(len(positions), bool)
    for lag in range(MAX_NGRAM_LENGTH):
        if lag >= 2:
            # Adjacent texts share a boundary space, but no n-gram may extend past it.
            in_bounds[offsets[:-1][sizes > lag - 2] + lag - 2] = False
        hashes ^= hashes >> 15
        hashes += np.roll(normalized, lag)[1:]
        hashes *= _HASH_MULTIPLIER
        keys.append((text_bits | hashes >> (32 - FEATURE_BITS))[in_bounds])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (keys >> FEATURE_BITS).astype(np.intp),
        (keys % _NUM_FEATURES).astype(np.intp),
        counts,
    )


def lowest_hashes_per_language(df: DataFrame, n: int) -> DataFrame:
    """Return the `n` lowest distinct 64-bit hashes (`draw`) per `lang`, with their `rank`.

    Hashes are counted in buckets of doubling width, and only the buckets up to the n-th hash are
    ranked. A task thus sees at most about twice `n` rows per language, even if the data is skewed.
    """
    bucket = F.floor(F.log2(F.col("draw") + 2.0**63 + 1))
    hashes = materialize(
        df.select("lang", "draw").distinct().withColumn("octave", bucket)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("octave")
    ) - F.col("count")
    bucket_counts = (
        hashes.groupBy("lang", "octave").count().withColumn("lower", preceding_count)
    )
    required_buckets = materialize(bucket_counts.filter(F.col("lower") < n))
    candidates = skew_safe_join(
        hashes, required_buckets, ["lang", "octave"], "left_semi"
    )
    return top_n_per_group(candidates.drop("octave"), ["lang"], ["draw"], n)


def _tf_idf(
    idf: np.ndarray, block: TextBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `ngram_counts`, but return sublinear TF-IDF values, L2-normalized per text."""
    text_indices, features, counts = ngram_counts(block)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    norms = np.sqrt(np.bincount(text_indices, values**2, len(block)), dtype=np.float32)
    return text_indices, features, values / norms.take(text_indices)


def _tf_idf_vectors(idf: np.ndarray, block: TextBlock) -> pa.Array:
    text_indices, features, values = _tf_idf(idf, block)
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(block)))
    features = features.astype(np.int32)
    return to_struct_array(
        features=to_list_array(offsets, features), values=to_list_array(offsets, values)
    )


def _inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    prepare_workers(documents.sparkSession)
    counts = (
        documents.select("text")
        .mapInArrow(_count_document_frequencies, "feature bigint, holders bigint")
        .groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        counts["feature"].to_numpy(), counts["holders"].to_numpy(), _NUM_FEATURES
    )
    return (1 + np.log((1 + documents.count()) / (1 + doc_freqs))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts in a partition that contain each feature."""
    doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
    for batch in batches:
        for block in iter_text_blocks(batch["text"].to_pylist()):
            doc_freqs += np.bincount(ngram_counts(block)[1], minlength=_NUM_FEATURES)
    seen_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"feature": seen_features, "holders": doc_freqs[seen_features]}
    )


def _stratified_sample(
    labelled: DataFrame, per_language: int, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` texts round-robin across languages, with a per-language `rank`."""
    keyed = labelled.select("lang", F.xxhash64("doc_id").alias("draw"), "text")
    ranked = lowest_hashes_per_language(keyed.drop("text"), per_language)
    sampled_keys = ranked.orderBy("rank", "lang").limit(max_examples)
    return (
        keyed.join(F.broadcast(sampled_keys), ["lang", "draw"])
        .groupBy("lang", "rank")
        .agg(F.min("text").alias("text"))
    )


def _text_and_excerpts() -> Column:
    def sample_excerpt(length: int) -> Column:
        max_start = F.greatest(F.length("text") - length, F.lit(1))
        start = F.pmod(F.hash("rank", F.lit(length)), max_start) + 1
        return F.substring("text", start, F.lit(length))

    return F.array("text", *map(sample_excerpt, _EXCERPT_CHARS))
