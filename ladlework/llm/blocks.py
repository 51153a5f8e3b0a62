"""Batches of texts concatenated into one code point array for vectorized NumPy processing.

Variable-length groups are described by `offsets`: group i is the slice `offsets[i]:offsets[i + 1]`.
"""

import functools
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

BLOCK_CHARS = 2**17
BLOCK_TEXTS = 2**12

_NUM_CODE_POINTS = 0x110000
_LETTER_PLANES_END = 0x40000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class CharClass(IntEnum):
    """Character classes. Values of `DIGIT` and above are word characters."""

    SPACE = 0
    STOP = 1
    PAUSE = 2
    EXCLAMATION = 3
    SYMBOL = 4
    CONTROL = 5
    DIGIT = 6
    LETTER = 7
    CAPITAL = 8
    IDEOGRAPH = 9


@dataclass(frozen=True)
class Words:
    """Character spans, 64-bit hashes and per-text offsets for the words in a block."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @functools.cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_group_ids(self.offsets)

    @functools.cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return self.offsets[1:][self.owners] - np.arange(len(self.hashes))

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating it at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, ngram_size):
            ngram_hashes *= _GOLDEN_RATIO
            ngram_hashes[:-shift] += self.hashes[shift:] * (
                self.remaining[:-shift] > shift
            )
        return ngram_hashes


class TextBlock:
    """A batch of complete texts, each followed by a newline. Null texts are treated as empty."""

    def __init__(self, texts: Sequence[str | None]):
        self.texts = texts
        self.offsets = sizes_to_offsets([len(text or "") + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.texts)

    @functools.cached_property
    def chars(self) -> np.ndarray:
        """The code points of the concatenated texts."""
        return code_points("".join(f"{text or ''}\n" for text in self.texts))

    @functools.cached_property
    def kinds(self) -> np.ndarray:
        """The `CharClass` of each character."""
        return _char_class_table().take(self.chars)

    @functools.cached_property
    def lower_case(self) -> np.ndarray:
        """The lowercased code points, aligned one-to-one with `chars`."""
        return _lower_case_table().take(self.chars)

    def words(self) -> Words:
        """Split into alphanumeric words, hashed in lowercase. Each ideograph is a separate word."""
        return self.split(
            self.lower_case,
            self.kinds >= CharClass.DIGIT,
            self.kinds == CharClass.IDEOGRAPH,
        )

    def split(
        self,
        chars: np.ndarray,
        word_mask: np.ndarray,
        standalone_mask: np.ndarray | None = None,
    ) -> Words:
        """Split `chars` into words, one per contiguous run selected by `word_mask`.

        Characters also selected by `standalone_mask` become single-character words.
        """
        joinable = (
            word_mask if standalone_mask is None else word_mask & ~standalone_mask
        )
        continues_word = np.concatenate(
            ([False], joinable[:-1] & joinable[1:], [False])
        )
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        hashes = _hash_groups(chars[word_mask], ends - starts)
        return Words(starts, ends, hashes, np.searchsorted(starts, self.offsets))


def iter_text_blocks(
    texts: Iterable[str | None], max_chars: int = BLOCK_CHARS
) -> Iterator[TextBlock]:
    """Batch texts in order into one or more blocks. Only single-text blocks may exceed `max_chars`."""
    batch, batch_chars = [], 0
    for text in texts:
        length = len(text or "")
        if batch and (batch_chars + length > max_chars or len(batch) == BLOCK_TEXTS):
            yield TextBlock(batch)
            batch, batch_chars = [], 0
        batch.append(text)
        batch_chars += length
    yield TextBlock(batch)


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets starting at zero."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_groups(chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a multilinear hash of each group, using a pseudorandom multiplier per position."""
    if not len(lengths):
        return np.empty(0, np.uint64)
    starts = sizes_to_offsets(lengths)[:-1]
    multipliers = mix64(
        np.arange(1, lengths.max() + 1, dtype=np.uint64) * _GOLDEN_RATIO
    )
    positions = np.arange(len(chars))
    positions -= np.repeat(starts, lengths)
    terms = multipliers.take(positions)
    terms *= chars + 1
    return mix64(np.add.reduceat(terms, starts))


def _classify_char(char: str) -> CharClass:
    category = unicodedata.category(char)
    if category in ("Lu", "Lt"):
        return CharClass.CAPITAL
    if category == "Lo" and unicodedata.east_asian_width(char) == "W":
        return CharClass.IDEOGRAPH
    if category[0] in "LM":
        return CharClass.LETTER
    if category[0] == "N":
        return CharClass.DIGIT
    if char.isspace():
        return CharClass.SPACE
    if category[0] == "C":
        return CharClass.CONTROL
    if char in ".?。？":
        return CharClass.STOP
    if char in ",;:、，":
        return CharClass.PAUSE
    return CharClass.EXCLAMATION if char in "!！" else CharClass.SYMBOL


@functools.cache
def _char_class_table() -> np.ndarray:
    table = np.full(_NUM_CODE_POINTS, CharClass.CONTROL, np.uint8)
    table[:_LETTER_PLANES_END] = [
        _classify_char(chr(code)) for code in range(_LETTER_PLANES_END)
    ]
    return table


@functools.cache
def _lower_case_table() -> np.ndarray:
    table = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_char_class_table() == CharClass.CAPITAL)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table
