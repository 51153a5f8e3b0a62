"""A SentencePiece unigram tokenizer, vectorized over a block of texts."""

import itertools
from array import array
from collections.abc import Sequence
from enum import Enum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladlework.llm.blocks import code_points, sizes_to_offsets, offsets_to_group_ids
from ladlework.llm.double_array import DoubleArrayTrie
from ladlework.llm.workers import to_list_array

SPACE_MARKER = "▁"

# Penalty for an out-of-vocabulary character relative to the lowest piece score, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_REPLACEMENT = "�".encode()
_UNKNOWN, _INSIDE = -1, -2
_WINDOW_CHARS = 2**15
_LONG_WORD_CHARS = 2**10


class PieceType(Enum):
    """The type of a vocabulary entry."""

    TEXT = "text"
    BYTE = "byte"
    CONTROL = "control"
    UNKNOWN = "unknown"


class Piece(NamedTuple):
    """A vocabulary entry. Spaces are written as `SPACE_MARKER`, and bytes in the form `<0x0A>`."""

    text: str
    log_score: float = 0.0
    role: PieceType = PieceType.TEXT

    def surface(self) -> bytes:
        """Return the bytes this piece decodes to."""
        if self.role is PieceType.TEXT:
            return self.text.replace(SPACE_MARKER, " ").encode()
        if self.role is PieceType.BYTE:
            return bytes([int(self.text[1:-1], 16)])
        return _REPLACEMENT if self.role is PieceType.UNKNOWN else b""


class UnigramModel:
    """Segments texts into the pieces with the highest total score. A piece's id is its index."""

    def __init__(self, pieces: Sequence[Piece], leading_space: bool = True):
        """If `leading_space` is set, a space is prepended to each non-empty text before encoding."""

        def get_ids_by_surface(piece_type: PieceType) -> dict[bytes, int]:
            return {
                x.surface(): i for i, x in enumerate(pieces) if x.role is piece_type
            }

        piece_to_id = {
            surface.decode(): i
            for surface, i in get_ids_by_surface(PieceType.TEXT).items()
        }
        byte_ids = [i for _, i in sorted(get_ids_by_surface(PieceType.BYTE).items())]
        self._byte_ids = np.array(byte_ids, np.int32) if len(byte_ids) == 256 else None
        self._unknown_id = get_ids_by_surface(PieceType.UNKNOWN).get(_REPLACEMENT)
        if self._byte_ids is None and self._unknown_id is None:
            raise ValueError(
                "the vocabulary needs a piece for every byte, or an unknown piece"
            )

        self._trie = DoubleArrayTrie(piece_to_id)
        self._longest_piece = max(map(len, piece_to_id), default=1)
        min_score = min(
            (pieces[i].log_score for i in piece_to_id.values()), default=0.0
        )
        self._scores = np.array(
            [*(x.log_score for x in pieces), min_score - _UNKNOWN_PENALTY]
        )
        self._surfaces = pa.array(
            [*(x.surface() for x in pieces), _REPLACEMENT], pa.binary()
        )
        self._lead = " " if leading_space else ""
        self._spans_words = any(" " in text.lstrip(" ") for text in piece_to_id)

    def encode(self, texts: Sequence[str | None]) -> pa.ListArray:
        """Return each text's token ids, or null for null text. Each distinct word is encoded once."""
        prefixed_texts = [self._lead + text if text else "" for text in texts]
        chars = code_points("".join(prefixed_texts))
        text_offsets = sizes_to_offsets([len(text) for text in prefixed_texts])
        is_boundary = np.zeros(len(chars) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (chars[1:] == ord(" ")) & (chars[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        distinct_chars, distinct_offsets, inverse_idx = _distinct_words(
            chars, word_offsets
        )
        ids_by_word = self._encode_words(distinct_chars, distinct_offsets).take(
            inverse_idx
        )
        offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets))
        null_mask = pa.array([text is None for text in texts], pa.bool_())
        return pa.ListArray.from_arrays(offsets, ids_by_word.values, mask=null_mask)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each id list to text. Out-of-vocabulary ids and invalid UTF-8 become U+FFFD."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        oov_id = len(self._surfaces) - 1
        surfaces = self._surfaces.take(
            np.where((flat_ids >= 0) & (flat_ids < oov_id), flat_ids, oov_id)
        )
        joined = pc.binary_join(
            to_list_array(ids.offsets.to_numpy(), surfaces), b""
        ).to_pylist()
        return [
            text.decode(errors="replace").removeprefix(self._lead) if is_valid else None
            for text, is_valid in zip(joined, ids.is_valid().to_pylist())
        ]

    def _encode_words(self, chars: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        ids_by_position = np.full(len(chars), _INSIDE, np.int32)
        long_word_idx = np.flatnonzero(np.diff(offsets) > _LONG_WORD_CHARS)
        window_starts = np.searchsorted(
            offsets, np.arange(0, len(chars), _WINDOW_CHARS)
        )
        batch_bounds = np.unique(
            np.concatenate(
                (window_starts, long_word_idx, long_word_idx + 1, [len(offsets) - 1])
            )
        )
        for first, end in itertools.pairwise(batch_bounds):
            low, high = offsets[first], offsets[end]
            if first in long_word_idx:
                starts, ids = self._split_long_word(chars[low:high])
            else:
                starts, ids = self._split_words(
                    chars[low:high], offsets[first : end + 1] - low
                )
            ids_by_position[low:high][starts] = ids

        token_counts = (ids_by_position != _INSIDE).astype(np.intp)
        unknown_idx = np.flatnonzero(ids_by_position == _UNKNOWN)
        token_counts[unknown_idx], fallback_ids = self._fall_back(chars[unknown_idx])
        token_ids = np.repeat(ids_by_position, token_counts)
        token_ids[token_ids == _UNKNOWN] = fallback_ids
        return to_list_array(sizes_to_offsets(token_counts)[offsets], token_ids)

    def _edges(self, chars: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return lattice edges (starts, ends, ids) for all piece matches and unknown characters."""
        starts, ends, ids = self._trie.occurrences(chars, limits)
        is_unknown = np.ones(len(chars), bool)
        is_unknown[starts[ends - starts == 1]] = False
        unk_starts = np.flatnonzero(is_unknown).astype(np.int32)
        unk_ids = np.full_like(unk_starts, _UNKNOWN)
        return tuple(
            map(
                np.concatenate,
                ((starts, unk_starts), (ends, unk_starts + 1), (ids, unk_ids)),
            )
        )

    def _split_words(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start and id of each piece in the best segmentation of a batch of words."""
        starts, ends, ids = self._edges(chars, np.repeat(offsets[1:], np.diff(offsets)))
        path = _viterbi_path(len(chars), starts, ends, self._scores.take(ids))
        return starts[path], ids[path]

    def _split_long_word(self, chars: np.ndarray) -> tuple[array, array]:
        """Segment one long word sequentially, keeping only one window's edges in memory at a time."""
        best_scores = array("d", [0.0]) + array("d", [-np.inf]) * len(chars)
        backpointers, best_ids = (array("i", [0]) * len(best_scores) for _ in range(2))
        for low in range(0, len(chars), _WINDOW_CHARS):
            window = chars[low : low + _WINDOW_CHARS + self._longest_piece]
            starts, ends, ids = self._edges(window, np.full(len(window), len(window)))
            order = np.argsort(starts)[: np.count_nonzero(starts < _WINDOW_CHARS)]
            edges = (starts + low, ends + low, ids, self._scores.take(ids))
            for start, end, piece_id, score in zip(
                *(column[order].tolist() for column in edges)
            ):
                if best_scores[start] + score > best_scores[end]:
                    best_scores[end], backpointers[end], best_ids[end] = (
                        best_scores[start] + score,
                        start,
                        piece_id,
                    )

        starts = array("i")
        ids = array("i")
        end = len(chars)
        while end:
            ids.append(best_ids[end])
            starts.append(end := backpointers[end])
        return starts, ids

    def _fall_back(
        self, chars: np.ndarray
    ) -> tuple[np.ndarray | int, np.ndarray | int]:
        """Return the fallback token count per unknown character, and the flattened fallback ids."""
        if self._byte_ids is None:
            return 1, self._unknown_id
        utf8 = np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8)
        return (
            np.searchsorted([0, 0x80, 0x800, 0x10000], chars, "right"),
            self._byte_ids[utf8],
        )


def _distinct_words(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deduplicate words, returning their code points, offsets and each input word's index in them."""
    buffers = [None, pa.py_buffer(offsets * chars.itemsize), pa.py_buffer(chars)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    offsets = (
        sizes_to_offsets(pc.binary_length(words.dictionary).to_numpy())
        // chars.itemsize
    )
    data_buffer = words.dictionary.buffers()[2] or b""
    return (
        np.frombuffer(data_buffer, chars.dtype, offsets[-1]),
        offsets,
        words.indices.to_numpy(),
    )


def _viterbi_path(
    size: int, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the edge indices of the best path from 0 to `size`. Ties go to the longer last edge.

    Every path passes through the positions that no edge spans, so the segments between them are
    independent and are processed together, one character per step.
    """
    span_deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    boundaries = np.flatnonzero(np.cumsum(span_deltas) == 0)
    depths = (np.arange(size) - boundaries[offsets_to_group_ids(boundaries)]).take(
        starts
    )
    order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    starts = starts.take(order)
    ends = ends.take(order)
    scores = scores.take(order)
    depth_offsets = sizes_to_offsets(np.bincount(depths, minlength=1)).tolist()

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.intp)
    for low, high in itertools.pairwise(depth_offsets):
        path_scores = scores[low:high] + (
            best_scores.take(starts[low:high]) if low else 0.0
        )
        better_idx = np.flatnonzero(path_scores > best_scores.take(ends[low:high]))
        improved_ends = ends[low:high].take(better_idx)
        best_scores[improved_ends], backpointers[improved_ends] = (
            path_scores.take(better_idx),
            better_idx + low,
        )

    path = [backpointers[boundaries[1:]]]
    while len(pending_edges := path[-1][path[-1] >= depth_offsets[1]]):
        path.append(backpointers.take(starts.take(pending_edges)))
    return order.take(np.concatenate(path))
