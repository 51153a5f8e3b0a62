"""Benchmark decontamination using word-level approximate string matching.

An item that allows k edits is split into k + 1 n-grams, so by the pigeonhole principle at least one
must match exactly. Exact n-gram hits are cheap to find, and only the words around each hit are
verified against the item, using Myers's bit-parallel edit distance.
"""

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladlework.llm.blocks import TextBlock, Words, iter_text_blocks
from ladlework.llm.columns import pack_columns, unpack_columns, with_struct_fields
from ladlework.llm.workers import (
    to_list_array,
    make_text_udf,
    sanitize_utf8,
    to_struct_array,
)
from ladlework.operators.joins import skew_safe_join, selective_join, spread
from ladlework.sources.scratch import materialize

_PREFILTER_BITS = 23
_ITEM_OVERHEAD_CHARS = 32
_SECTIONS_PER_CHECK = 256
_NGRAMS_SCHEMA = "array<struct<piece: bigint, position: bigint>>"
_SECTIONS_SCHEMA = f"array<struct<pattern: binary, pieces: {_NGRAMS_SCHEMA}>>"
_MATCH_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "distance", "start", "end")]
    + [(name, pa.bool_()) for name in ("short", "decisive")]
)
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, distance: bigint, start: bigint, end: bigint,"
    " short: boolean, decisive: boolean>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching an item. Words are case-insensitive runs of letters and digits.

    Up to `error_percent` of an item's words, rounded down, may be substituted, deleted or inserted.
    Items with fewer than `min_words` words are short and must match exactly. Items with more than
    `max_words` are split into equal sections, any of which may match.
    """

    error_percent: int = 20
    min_words: int = 8
    max_words: int = 2000

    def __post_init__(self):
        if (
            not 0 <= self.error_percent < 100
            or not 0 < 2 * self.min_words <= self.max_words
        ):
            raise ValueError(
                "error_percent must be under 100, and max_words at least 2 min_words"
            )

    def budget(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for an item of `num_words` words."""
        return (
            num_words * self.error_percent // 100 if num_words >= self.min_words else 0
        )

    def is_decisive(self, num_words: int, num_text_words: int) -> bool:
        """Return whether a match on an item of `num_words` words is unlikely to be coincidental.

        A short item must span the whole text, or have at least as many words as a match on an item
        of `min_words` words must leave unedited (seven by default).
        """
        return num_words == num_text_words or num_words >= self.min_words - self.budget(
            self.min_words
        )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    index_chars: int = 16 * 2**20,
) -> DataFrame:
    """Search documents for benchmark items (`item_id`, `text`); add `contaminated` and `matches`.

    Each match has the `item_id`, the minimum edit `distance` in words, and the zero-based code
    point range [`start`, `end`) of the first passage at that distance. Documents and items that are
    null or have no words never match. Duplicate items produce one match, and duplicate documents
    get the same matches. Long texts are not truncated. Empty input returns no rows, and existing
    columns with the output names are overwritten.

    Matches on short items are flagged `short`; all other matches are always `decisive`. A document
    is contaminated if any of its matches is decisive; see `MatchConfig.is_decisive`.

    A benchmark of at most `index_chars` characters is broadcast, which avoids shuffling the
    documents. A larger one stays distributed, and its n-grams are joined to the documents.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    items = materialize(items.dropna(subset="text").distinct())
    if (
        items.agg(F.sum(F.length("text") + _ITEM_OVERHEAD_CHARS)).first()[0] or 0
    ) <= index_chars:
        index = ItemIndex(items.collect(), matching)
        packed_df = pack_columns(documents)
        matches = make_text_udf(documents.sparkSession, index.search, _MATCHES_SCHEMA)(
            "row.text"
        )
    else:
        matches_df = _find_matches_by_join(documents, items, matching)
        packed_df = skew_safe_join(
            pack_columns(documents, digest=_text_digest()),
            matches_df,
            ["digest"],
            "left",
        )
        matches = F.coalesce("found", F.array().cast(_MATCHES_SCHEMA))
    packed_df = with_struct_fields(
        packed_df, F.struct(F.array_sort(matches).alias("matches"))
    )
    best_matches = F.filter(
        "matches",
        lambda match, i: (i == 0)
        | ~match.item_id.eqNullSafe(F.get("matches", i - 1).item_id),
    )
    return unpack_columns(
        packed_df,
        contaminated=F.exists("matches", lambda x: x.decisive),
        matches=best_matches,
    )


def find_best_match_end(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`.

    Each column of the dynamic programming matrix is encoded as two bit vectors, `vp` and `vn`, of
    its positive and negative vertical deltas (Myers, "A fast bit-vector algorithm for approximate
    string matching", 1999).
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq = symbol_masks.get(symbol, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vn = (hp << 1) & d0 & full_mask
        vp = (hn << 1 | ~(hp << 1 | d0)) & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemIndex:
    """Index of item n-grams by length and hash, with the word hashes needed to verify hits."""

    def __init__(self, items: Sequence[tuple[int | None, str]], matching: MatchConfig):
        self._matching = matching
        self._sections: list[tuple[int | None, np.ndarray]] = []
        chunks_by_length = defaultdict(list)
        item_ids = (item_id for item_id, _ in items)
        for block in iter_text_blocks(text for _, text in items):
            words = block.words()
            for length, ngrams in self._cut(words, item_ids).items():
                starts, section_ids, offsets = np.array(ngrams).T
                chunks_by_length[length].append(
                    (words.run_hashes(length)[starts], section_ids, offsets)
                )

        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._pieces = {}
        for length, chunks in chunks_by_length.items():
            hashes, section_ids, offsets = map(np.concatenate, zip(*chunks))
            order = np.argsort(hashes)
            self._pieces[length] = (
                hashes[order],
                np.column_stack((section_ids, offsets))[order],
            )
            self._sieve[_prefilter_buckets(hashes)] = True

    def search(self, block: TextBlock) -> pa.Array:
        """Return the best match for every section found in each text."""
        words = block.words()
        matches = [[] for _ in block.texts]
        for text_idx, hits in self._hits(words).items():
            word_slice = slice(*words.offsets[text_idx : text_idx + 2])
            starts, ends = (
                bounds[word_slice] - block.offsets[text_idx]
                for bounds in (words.starts, words.ends)
            )
            alignments = defaultdict(set)
            for position, postings in hits:
                for section_id, offset in postings.tolist():
                    alignments[section_id].add(position - word_slice.start - offset)
            candidates = [
                (*self._sections[section_id], positions)
                for section_id, positions in alignments.items()
            ]
            matches[text_idx] = _find_best_matches(
                self._matching, candidates, words.hashes[word_slice], starts, ends
            )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _cut(
        self, words: Words, item_ids: Iterator[int | None]
    ) -> dict[int, list[tuple]]:
        """Store item sections and return n-grams by length as (start, section id, offset in it)."""
        ngrams = defaultdict(list)
        for (item_start, item_end), item_id in zip(
            itertools.pairwise(words.offsets.tolist()), item_ids
        ):
            for low, high, ngram_bounds in _iter_section_bounds(
                self._matching, item_start, item_end
            ):
                for start, stop in ngram_bounds:
                    ngrams[stop - start].append(
                        (start, len(self._sections), start - low)
                    )
                self._sections.append((item_id, words.hashes[low:high]))
        return ngrams

    def _hits(self, words: Words) -> dict[int, list[tuple[int, np.ndarray]]]:
        """Return n-gram hits by text, each as a position and its (section id, offset) postings."""
        hits = defaultdict(list)
        for length, (indexed_hashes, postings) in self._pieces.items():
            hashes = words.run_hashes(length)
            positions = np.flatnonzero(self._sieve.take(_prefilter_buckets(hashes)))
            low, high = (
                np.searchsorted(indexed_hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            hit_rows = np.column_stack((words.owners[positions], positions, low, high))[
                low < high
            ]
            for text_idx, position, start, end in hit_rows.tolist():
                hits[text_idx].append((position, postings[start:end]))
        return hits


def _find_matches_by_join(
    documents: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the `digest` and matches (`found`) of each distinct text with at least one match."""
    spark = documents.sparkSession
    split_items_udf = make_text_udf(
        spark, functools.partial(_split_items, matching), _SECTIONS_SCHEMA
    )
    sections = materialize(
        spread(items, "item_id", "text")
        .select("item_id", F.inline(split_items_udf("text")))
        .withColumn("section", F.monotonically_increasing_id())
    )
    item_ngrams = sections.select("section", F.inline("pieces")).withColumnRenamed(
        "position", "lead"
    )
    section_sizes = (
        sections.select((F.length("pattern") / 8).cast("int")).distinct().collect()
    )
    ngram_bounds = (
        _split_range(0, size, matching.budget(size) + 1) for (size,) in section_sizes
    )
    lengths = sorted(
        {stop - start for bounds in ngram_bounds for start, stop in bounds}
    )
    hash_ngrams_udf = make_text_udf(
        spark, functools.partial(_hash_ngrams, lengths), _NGRAMS_SCHEMA
    )
    texts = materialize(
        documents.select(_text_digest(), sanitize_utf8("text").alias("text"))
        .dropna()
        .distinct()
    )
    hits = (
        selective_join(
            texts.select("digest", F.inline(hash_ngrams_udf("text"))),
            item_ngrams,
            ["piece"],
        )
        .groupBy("digest", "section")
        .agg(F.collect_set(F.col("position") - F.col("lead")).alias("positions"))
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("section"))
    hits = materialize(
        hits.withColumn("batch", F.floor(row_number / _SECTIONS_PER_CHECK))
    )

    @F.udf(_MATCHES_SCHEMA, useArrow=False)
    def verify_udf(text, candidates):
        words = TextBlock([text]).words()
        decoded = [
            (item_id, np.frombuffer(pattern, np.uint64), positions)
            for item_id, pattern, positions in candidates
        ]
        return _find_best_matches(
            matching, decoded, words.hashes, words.starts, words.ends
        )

    return materialize(
        skew_safe_join(hits, sections.drop("pieces"), ["section"])
        .groupBy("digest", "batch")
        .agg(
            F.collect_list(F.struct("item_id", "pattern", "positions")).alias(
                "candidates"
            )
        )
        .join(texts.hint("merge"), "digest")
        .select("digest", F.explode(verify_udf("text", "candidates")).alias("match"))
        .groupBy("digest")
        .agg(F.collect_list("match").alias("found"))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_utf8("text"), 256)).alias("digest")


def _split_items(matching: MatchConfig, block: TextBlock) -> pa.Array:
    """Split items into sections of serialized word hashes and n-gram (hash, position) pairs."""
    words = block.words()
    get_hashes = functools.cache(lambda length: words.run_hashes(length).view(np.int64))
    sections = [
        [
            (
                words.hashes[low:high].tobytes(),
                [(get_hashes(b - a)[a], a - low) for a, b in ngram_bounds],
            )
            for low, high, ngram_bounds in _iter_section_bounds(
                matching, item_start, item_end
            )
        ]
        for item_start, item_end in itertools.pairwise(words.offsets.tolist())
    ]
    ngrams_type = pa.list_(pa.struct([("piece", pa.int64()), ("position", pa.int64())]))
    return pa.array(
        sections,
        pa.list_(pa.struct([("pattern", pa.binary()), ("pieces", ngrams_type)])),
    )


def _hash_ngrams(lengths: Sequence[int], block: TextBlock) -> pa.Array:
    """Return the hash and position of every word n-gram of the given lengths in each text."""
    words = block.words()
    hashes = np.empty((len(words.hashes), len(lengths)), np.uint64)
    for column, length in enumerate(lengths):
        hashes[:, column] = words.run_hashes(length)
    starts, columns = np.nonzero(words.remaining[:, None] >= np.array(lengths))
    positions = starts - words.offsets[words.owners[starts]]
    ngrams = to_struct_array(
        piece=hashes[starts, columns].view(np.int64), position=positions
    )
    return to_list_array(np.searchsorted(starts, words.offsets), ngrams)


def _find_best_matches(
    matching: MatchConfig,
    candidates: Iterable[tuple[int | None, np.ndarray, Iterable[int]]],
    word_hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list[tuple]:
    """Return the best match, if any, per (item id, section hashes, start positions) candidate."""
    matches = []
    for item_id, pattern, positions in candidates:
        size = len(pattern)
        verified = _verify_candidates(
            pattern.tolist(), word_hashes, sorted(positions), matching.budget(size)
        )
        if best := min(verified, default=None):
            distance, first, last = best
            flags = (
                size < matching.min_words,
                matching.is_decisive(size, len(word_hashes)),
            )
            matches.append(
                (item_id, distance, int(starts[first]), int(ends[last]), *flags)
            )
    return matches


def _verify_candidates(
    pattern: list[int], word_hashes: np.ndarray, positions: list[int], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (distance, first word index, last word index) for matches near `positions`."""
    for low, high in _merge_windows(positions, max_edits, len(pattern) + max_edits):
        window = word_hashes[low:high].tolist()
        distance, end = find_best_match_end(pattern, window)
        if distance <= max_edits:
            _, length = find_best_match_end(pattern[::-1], reversed(window[:end]))
            yield distance, low + end - length, low + end - 1


def _iter_section_bounds(
    matching: MatchConfig, start: int, end: int
) -> Iterator[tuple[int, int, Iterator]]:
    """Yield the start, end and n-gram bounds of each section in an item's word range."""
    for low, high in _split_range(start, end, -((start - end) // matching.max_words)):
        yield low, high, _split_range(low, high, matching.budget(high - low) + 1)


def _split_range(start: int, end: int, num_parts: int) -> Iterator[tuple[int, int]]:
    size = end - start
    return (
        (start + size * i // num_parts, start + size * (i + 1) // num_parts)
        for i in range(num_parts)
    )


def _merge_windows(positions: list[int], before: int, after: int) -> list[list[int]]:
    """Return the windows around ascending `positions`, merging any that overlap."""
    windows = []
    for position in positions:
        if windows and position - before <= windows[-1][1]:
            windows[-1][1] = position + after
        else:
            windows.append([max(position - before, 0), position + after])
    return windows


def _prefilter_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
