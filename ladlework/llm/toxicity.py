"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

Each word's score is the log-odds that it comes from a toxic document, minus a small penalty. A
passage is a maximal segment of these scores. Each passage is tested against the null distribution
for clean texts of the same length, and a document's score is derived from the total surprisal
(negative log p-value) of its passages.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlework.functions.numbers import exact_sum
from ladlework.llm.blocks import TextBlock, Words, mix64
from ladlework.llm.boosting import sigmoid
from ladlework.llm.columns import pack_columns, unpack_columns, with_struct_fields
from ladlework.llm.segments import NullDistribution, maximal_segments
from ladlework.llm.workers import to_list_array, make_text_udf, to_struct_array
from ladlework.operators.joins import lookup_join
from ladlework.sources.scratch import materialize

VOCABULARY_BITS = 22

# Dirichlet prior on a toxic word's (toxic, clean) counts, and the prior fraction of toxic words.
_TOXIC_WORD_PRIOR = (3.0, 1.0)
_TOXIC_WORD_FRACTION = 1e-3

_WORD_PENALTY = 0.05
_MIN_PASSAGE_SCORE = 0.5
_REPEAT_WINDOW_WORDS = 50
_NUM_MIN_HASHES = 5
_SHINGLE_WIDTH = 5
_FULL_WEIGHT = 2**20
_EVIDENCE_BIN_WIDTH = 0.01

_PASSAGE_ARROW_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())]
)
_SCAN_SCHEMA = (
    "words bigint, passages array<struct<start: bigint, end: bigint, log_odds: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word scores, the passage null distribution, and logistic calibration coefficients."""

    word_scores: np.ndarray
    chance: NullDistribution
    intercept: float
    slope: float


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all documents (`doc_id`, `text`) that have a label (`doc_id`, `label`; 1 is toxic).

    A word counts once per document, and a group of near-duplicates counts as about one document, so
    repetition cannot make a neutral word look toxic. Calibration scans each document with
    leave-one-out counts. Only tables of bounded size are collected to the driver. Unless both
    classes are present, no word is learned as toxic, so no text is classified as toxic.
    """
    texts = documents.select("doc_id", "text")
    labelled_df = lookup_join(texts, labels.select("doc_id", "label"), ["doc_id"]).drop(
        "doc_id"
    )
    indexed_df = materialize(
        labelled_df.withColumn("example", F.monotonically_increasing_id())
    )
    examples = _with_weights(indexed_df)
    n_toxic, n_clean = _word_counts(examples)
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)

    def scan(label: int, n_toxic: np.ndarray, n_clean: np.ndarray) -> DataFrame:
        scores = _word_scores(n_toxic, n_clean, base_rate)
        return _with_passages(examples.filter(F.col("label") == label), scores).drop(
            "text"
        )

    scanned_df = materialize(
        scan(1, np.maximum(n_toxic - 1, 0), n_clean).union(
            scan(0, n_toxic, np.maximum(n_clean - 1, 0))
        )
    )
    null_dist = _fit_null_distribution(scanned_df.filter(F.col("label") == 0))
    return ToxicityModel(
        _word_scores(n_toxic, n_clean, base_rate),
        null_dist,
        *_fit_logistic_regression(scanned_df, null_dist)
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    significance: float = 0.05,
) -> DataFrame:
    """Add `score` (toxicity probability), `predicted` (1 if `score >= threshold`) and `passages`.

    `passages` lists each passage whose `p_value` is at most `significance`, with its `log_odds` and
    zero-based code point range [`start`, `end`). Repeats of a word within 50 words of a full-weight
    occurrence are weighted 1/2, 1/3 and so on; beyond that window the weight resets. Null and empty
    texts have no passages and get the minimum score, which is below 0.5. Long texts are not
    truncated, duplicates get the same result, and no shuffle is needed. Empty input returns no
    rows, and input columns with the same names as the outputs are replaced.
    """
    scanned_df = _with_passages(
        pack_columns(documents, text=F.col("text")), model.word_scores
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * _evidence(model.chance)))

    def with_p_value(passage: Column) -> Column:
        surprisal = model.chance.surprise(passage.log_odds, F.col("words"))
        return passage.withField("p_value", F.exp(-surprisal))

    scored_passages = F.transform("passages", with_p_value)
    return unpack_columns(
        scanned_df,
        score=score,
        predicted=(score >= threshold).cast("int"),
        passages=F.filter(
            scored_passages, lambda passage: passage.p_value <= significance
        ),
    )


def find_passages(word_scores: np.ndarray, block: TextBlock) -> pa.Array:
    """Return each text's word count and maximal segments scoring at least `_MIN_PASSAGE_SCORE`."""
    words = block.words()
    vocab_ids = _vocabulary_indices(words)
    scores = word_scores.take(vocab_ids).astype(np.float64)
    positive_idx = np.flatnonzero(scores > 0)
    scores[positive_idx] /= _repeat_ranks(
        positive_idx,
        words.owners[positive_idx] << VOCABULARY_BITS | vocab_ids[positive_idx],
    )

    passages = [[] for _ in block.texts]
    for text_idx in np.unique(words.owners[positive_idx]):
        word_slice = slice(*words.offsets[text_idx : text_idx + 2])
        prefix_sums = np.concatenate(([0.0], np.cumsum(scores[word_slice])))
        positions = np.flatnonzero(scores[word_slice] > 0)
        starts, ends = (
            bounds[word_slice] - block.offsets[text_idx]
            for bounds in (words.starts, words.ends)
        )
        positive_steps = zip(
            positions.tolist(),
            prefix_sums[positions].tolist(),
            prefix_sums[positions + 1].tolist(),
        )
        passages[text_idx] = [
            (starts[first], ends[last], after - before)
            for first, last, before, after in maximal_segments(positive_steps)
            if after - before >= _MIN_PASSAGE_SCORE
        ]
    return to_struct_array(
        words=np.diff(words.offsets),
        passages=pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE)),
    )


def _repeat_ranks(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rank each key's occurrences from 1.

    The rank resets once an occurrence is more than `_REPEAT_WINDOW_WORDS` after the last rank 1.
    """
    order = np.argsort(keys, kind="stable")
    ranks = np.ones(len(keys), np.int64)
    sorted_pos = positions[order]
    for i in 1 + np.flatnonzero(
        (np.diff(keys[order]) == 0) & (np.diff(sorted_pos) <= _REPEAT_WINDOW_WORDS)
    ):
        prev_rank = ranks[order[i - 1]]
        if sorted_pos[i] - sorted_pos[i - prev_rank] <= _REPEAT_WINDOW_WORDS:
            ranks[order[i]] = prev_rank + 1
    return ranks


def _with_passages(df: DataFrame, word_scores: np.ndarray) -> DataFrame:
    scan_udf = make_text_udf(
        df.sparkSession, functools.partial(find_passages, word_scores), _SCAN_SCHEMA
    )
    return with_struct_fields(df, scan_udf("text"))


def _vocabulary_indices(words: Words) -> np.ndarray:
    """Return each word's index in the hashed vocabulary."""
    return (words.hashes >> np.uint64(64 - VOCABULARY_BITS)).astype(np.intp)


def _distinct_vocabulary_indices(block: TextBlock) -> pa.Array:
    words = block.words()
    keys = np.sort(words.owners << VOCABULARY_BITS | _vocabulary_indices(words))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = np.searchsorted(keys, np.arange(len(block) + 1) << VOCABULARY_BITS)
    return to_list_array(offsets, (keys % 2**VOCABULARY_BITS).astype(np.int32))


def _min_hashes(block: TextBlock) -> pa.Array:
    words = block.words()
    hashes = words.run_hashes(_SHINGLE_WIDTH)
    signatures = np.zeros((len(block), _NUM_MIN_HASHES), np.uint64)
    nonempty_idx = np.flatnonzero(np.diff(words.offsets))
    for min_hash in signatures.T:
        hashes = mix64(hashes)
        min_hash[nonempty_idx] = np.minimum.reduceat(
            hashes, words.offsets[nonempty_idx]
        )
    return to_list_array(
        np.arange(len(block) + 1) * _NUM_MIN_HASHES, signatures.view(np.int64).ravel()
    )


def _with_weights(examples: DataFrame) -> DataFrame:
    """Add an integer `weight`: `_FULL_WEIGHT` divided by the text's near-duplicate group size.

    The group size is estimated as the median size of the text's MinHash buckets.
    """
    min_hash_udf = make_text_udf(examples.sparkSession, _min_hashes, "array<bigint>")
    min_hashes = materialize(
        examples.select(
            "example", "label", F.explode(min_hash_udf("text")).alias("mark")
        )
    )
    shared_hashes = (
        min_hashes.groupBy("label", "mark").count().filter(F.col("count") > 1)
    )
    group_sizes = (
        lookup_join(min_hashes, shared_hashes, ["label", "mark"])
        .groupBy("example")
        .agg(
            F.get(
                F.sort_array(F.collect_list("count"), asc=False), _NUM_MIN_HASHES // 2
            ).alias("copies")
        )
        .dropna()
    )
    weight = F.ceil(_FULL_WEIGHT / F.coalesce("copies", F.lit(1))).alias("weight")
    joined_df = lookup_join(examples, materialize(group_sizes), ["example"], "left")
    return joined_df.select("label", "text", weight)


def _weights_by_label() -> list[Column]:
    """Return aggregates that count `toxic` and `clean` documents, downweighting near-duplicates."""
    return [
        (
            F.sum(F.col("weight") * (F.col("label") == label).cast("int"))
            / _FULL_WEIGHT
        ).alias(name)
        for name, label in (("toxic", 1), ("clean", 0))
    ]


def _word_counts(examples: DataFrame) -> np.ndarray:
    """Return each hashed word's weighted document frequency as two rows: toxic and clean."""
    vocab_ids_udf = make_text_udf(
        examples.sparkSession, _distinct_vocabulary_indices, "array<int>"
    )
    doc_freqs = (
        examples.select(
            "label", "weight", F.explode(vocab_ids_udf("text")).alias("entry")
        )
        .groupBy("entry")
        .agg(*_weights_by_label())
        .select("entry", F.col("toxic").cast("float"), F.col("clean").cast("float"))
        .toArrow()
    )
    counts = np.zeros((2, 2**VOCABULARY_BITS), np.float32)
    counts[:, doc_freqs["entry"].to_numpy()] = (
        doc_freqs["toxic"].to_numpy(),
        doc_freqs["clean"].to_numpy(),
    )
    return counts


def _word_scores(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each word's toxicity log-odds ratio against the base rate, minus a penalty.

    The prior is a mixture. Nearly all words are neutral and occur in toxic documents at the base
    rate. The rest are toxic, with a Dirichlet prior on their rate. A word that happens to occur in
    one or two toxic documents therefore scores near zero.
    """
    observed_ids = np.flatnonzero(n_toxic)
    n_pos = n_toxic[observed_ids].astype(np.float64)
    n_neg = n_clean[observed_ids].astype(np.float64)
    prior_pos, prior_neg = _TOXIC_WORD_PRIOR
    base_rate = float(np.clip(base_rate, 1e-6, 1 - 1e-6))
    p_toxic = sigmoid(
        _log_odds(_TOXIC_WORD_FRACTION)
        + _log_beta(n_pos + prior_pos, n_neg + prior_neg)
        - _log_beta(prior_pos, prior_neg)
        - n_pos * math.log(base_rate)
        - n_neg * math.log1p(-base_rate)
    )
    toxic_rate = (n_pos + prior_pos) / (n_pos + n_neg + prior_pos + prior_neg)
    log_odds_ratio = _log_odds(
        p_toxic * toxic_rate + (1 - p_toxic) * base_rate
    ) - _log_odds(base_rate)
    # The null distribution is valid only if the expected word score in clean text is negative.
    penalty = _WORD_PENALTY + max(0.0, log_odds_ratio @ n_neg) / (
        n_clean.sum(dtype=np.float64) + 1
    )
    scores = np.full(len(n_toxic), -penalty, np.float32)
    scores[observed_ids] = log_odds_ratio - penalty
    return scores


def _log_odds(probability):
    return np.log(probability) - np.log1p(-probability)


def _log_beta(a, b):
    """Approximate log B(a, b) with Stirling's series, accurate to three decimals for inputs >= 1."""

    def log_gamma(x):
        return (
            (x - 0.5) * np.log(x)
            - x
            + math.log(math.tau) / 2
            + 1 / (12 * x)
            - 1 / (360 * x**3)
        )

    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def _fit_null_distribution(clean_df: DataFrame) -> NullDistribution:
    """Fit an exponential tail to clean texts' passage scores, smoothed with one pseudo-observation."""
    excess = F.aggregate(
        "passages", F.lit(0.0), lambda acc, x: acc + x.log_odds - _MIN_PASSAGE_SCORE
    )
    weight = F.col("weight") / _FULL_WEIGHT
    metrics = (F.col("words"), F.size("passages"), excess)
    totals = clean_df.agg(*[exact_sum(weight * metric) for metric in metrics]).first()
    word_count, passage_count, excess = (1 + (total or 0) for total in totals)
    decay = passage_count / excess
    return NullDistribution(
        decay, math.log(passage_count / word_count) + decay * _MIN_PASSAGE_SCORE
    )


def _evidence(null_dist: NullDistribution) -> Column:
    """Return total passage surprisal, log-scaled so that outliers do not dominate the regression."""

    def add_surprisal(acc: Column, passage: Column) -> Column:
        return acc + null_dist.surprise(passage.log_odds, F.col("words"))

    return F.log1p(F.aggregate("passages", F.lit(0.0), add_surprisal))


def _fit_logistic_regression(
    scanned_df: DataFrame, null_dist: NullDistribution
) -> tuple[float, float]:
    """Fit a logistic regression of the label on binned evidence and return (intercept, slope)."""
    histogram = (
        scanned_df.groupBy(
            F.round(_evidence(null_dist) / _EVIDENCE_BIN_WIDTH).alias("step")
        )
        .agg(*_weights_by_label())
        .collect()
    )
    bins, n_toxic, n_clean = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.column_stack((np.ones_like(bins), bins * _EVIDENCE_BIN_WIDTH))
    coefs, l2_penalty = np.zeros(2), 0.1
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        gradient = (
            features.T @ (probs * (n_toxic + n_clean) - n_toxic) + l2_penalty * coefs
        )
        hessian = (features.T * probs * (1 - probs) * (n_toxic + n_clean)) @ features
        coefs -= np.linalg.solve(hessian + l2_penalty * np.eye(2), gradient)
    # Clamp so that a text is never classified as toxic without evidence, whatever the class balance.
    return min(float(coefs[0]), -1.0), max(float(coefs[1]), 0.0)
