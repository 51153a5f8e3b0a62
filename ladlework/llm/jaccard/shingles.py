"""Text shingling and the Jaccard similarity threshold for linking two shingle sets."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ladlework.llm.blocks import TextBlock, sizes_to_offsets
from ladlework.llm.workers import to_list_array, to_struct_array


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links texts whose `width`-word shingle sets have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words is a single shingle, and a text with no words has none. Shingles are compared by
    their 64-bit hashes.
    """

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def needed_overlap(self, size, other_size):
        """Return the minimum overlap that links sets of the given sizes (scalars or arrays)."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    @property
    def margin(self) -> int:
        """The minimum prefix overlap with any linked set, as a percentage of the set's size."""
        return min(5, self.percent)

    def prefix_length(self, size: int) -> int:
        """Return the number of lowest hashes in a prefix: allowed mismatches plus the margin."""
        return -(-size * (100 - self.percent + self.margin) // 100)

    def sets(self, block: TextBlock) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        chars = block.chars
        is_whitespace = (chars == ord(" ")) | (
            (chars >= ord("\t")) & (chars <= ord("\r"))
        )
        is_upper = (chars >= ord("A")) & (chars <= ord("Z"))
        words = block.split(
            chars + is_upper * np.uint32(ord("a") - ord("A")), ~is_whitespace
        )
        hashes = words.run_hashes(self.width).view(np.int64)
        counts = np.diff(words.offsets)
        counts = np.maximum(counts - self.width + 1, counts > 0)
        spans = zip(words.offsets.tolist(), counts.tolist())
        return [_sorted_unique(hashes[start : start + count]) for start, count in spans]

    def outlines(self, block: TextBlock) -> pa.Array:
        """Return the signature of each text's shingle set: its size, 128-bit digest and prefix."""
        sets = self.sets(block)
        prefixes = [shingles[: self.prefix_length(len(shingles))] for shingles in sets]
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(digests, pa.binary()),
            prefix=to_list_array(
                sizes_to_offsets([len(prefix) for prefix in prefixes]),
                np.concatenate([np.empty(0, np.int64), *prefixes]),
            ),
        )


def isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Test whether each value is in `sorted_array`, which must be non-empty."""
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
    return (
        np.delete(sorted_hashes, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else sorted_hashes
    )
