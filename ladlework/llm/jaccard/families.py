"""Families of highly similar sets, delta-encoded against a leader set.

Comparing two families intersects their leaders once. All member overlaps are derived from that
result and the deltas, so near-duplicates are never indexed, shuffled or compared in full.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ladlework.llm.blocks import iter_text_blocks
from ladlework.llm.jaccard.shingles import JaccardSimilarity, isin_sorted

MAX_MEMBERS = 512

FAMILY_SCHEMA = (
    "set_ids array<bigint>, copies array<bigint>, leader array<bigint>,"
    " added array<array<bigint>>, removed array<array<bigint>>"
)

_MAX_CHANGE_CELLS = 2**22
_MAX_OPEN_FAMILIES = 4
_MIN_SIMILARITY = 0.5


class Family:
    """Shingle sets stored as deltas from a leader, with their ids and duplicate counts."""

    def __init__(self, set_ids, copies, leader, added, removed):
        self.set_ids = set_ids
        self.copies = copies
        self.leader = leader
        self.added, self.removed = added, removed
        self._change_count = sum(map(len, added + removed))

    @classmethod
    def led_by(cls, set_id: int, copies: int, shingles: np.ndarray) -> "Family":
        """Create a family with the given set as its leader and only member."""
        return cls([set_id], [copies], shingles, [shingles[:0]], [shingles[:0]])

    @classmethod
    def from_arrow(cls, row: pa.StructScalar) -> "Family":
        """Deserialize a family from an Arrow struct matching `FAMILY_SCHEMA`."""
        return cls(
            *(row[name].values.to_numpy() for name in ("set_ids", "copies", "leader")),
            *(list(row[name].values.to_numpy(False)) for name in ("added", "removed")),
        )

    def admit(self, set_id: int, copies: int, shingles: np.ndarray) -> bool:
        """Add a set if it is similar to the leader and size limits allow. Return True if added."""
        added = shingles[~isin_sorted(shingles, self.leader)]
        overlap = len(shingles) - len(added)
        union_size = len(self.leader) + len(added)
        num_members = len(self.set_ids) + 1
        num_changes = self._change_count + union_size - overlap
        too_large = (
            num_members > MAX_MEMBERS or num_members * num_changes > _MAX_CHANGE_CELLS
        )
        if too_large or overlap < _MIN_SIMILARITY * union_size:
            return False
        self.set_ids.append(set_id)
        self.copies.append(copies)
        self.added.append(added)
        self.removed.append(self.leader[~isin_sorted(self.leader, shingles)])
        self._change_count = num_changes
        return True

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the matrix of intersection sizes between this family's members and `other`'s."""
        leader_overlap = np.count_nonzero(isin_sorted(self.leader, other.leader))
        changed_in_both = np.intersect1d(self._changes[1], other._changes[1])
        cross_terms = (
            self._signs_at(changed_in_both) @ other._signs_at(changed_in_both).T
        )
        overlap_deltas = self._gains(other.leader)[:, None] + other._gains(self.leader)
        return leader_overlap + (overlap_deltas + cross_terms).astype(np.int64)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each member."""
        size_deltas = [
            len(added) - len(removed)
            for added, removed in zip(self.added, self.removed)
        ]
        return len(self.leader) + np.array(size_deltas)

    @functools.cached_property
    def _changes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The member index, shingle and sign of every difference from the leader."""
        num_members = len(self.set_ids)
        counts = [len(shingles) for shingles in self.added + self.removed]
        is_removed, members = np.divmod(
            np.repeat(np.arange(2 * num_members), counts), num_members
        )
        return members, np.concatenate(self.added + self.removed), 1 - 2 * is_removed

    def _gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with `shingles` minus the leader's overlap."""
        members, changed, signs = self._changes
        return np.bincount(
            members, signs * isin_sorted(changed, shingles), len(self.set_ids)
        )

    def _signs_at(self, shingles: np.ndarray) -> np.ndarray:
        """Return a member-by-shingle matrix: 1 if added, -1 if removed and 0 otherwise."""
        matrix = np.zeros((len(self.set_ids), len(shingles)), np.float32)
        if len(shingles):
            members, changed, signs = self._changes
            mask = isin_sorted(changed, shingles)
            matrix[members[mask], shingles.searchsorted(changed[mask])] = signs[mask]
        return matrix


def form_families(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group rows (`set_id`, `copies`, `text`) into families.

    Expects the input to be ordered so that similar texts are close together.
    """
    open_families: list[Family] = []
    for batch in batches:
        blocks = iter_text_blocks(batch["text"].to_pylist())
        shingle_sets = itertools.chain.from_iterable(map(similarity.sets, blocks))
        evicted = []
        for member in zip(
            batch["set_id"].to_pylist(), batch["copies"].to_pylist(), shingle_sets
        ):
            matched = next(
                (family for family in open_families if family.admit(*member)), None
            )
            open_families = [
                matched or Family.led_by(*member),
                *(x for x in open_families if x is not matched),
            ]
            if len(open_families) > _MAX_OPEN_FAMILIES:
                evicted.append(open_families.pop())
        yield _to_record_batch(evicted)
    yield _to_record_batch(open_families)


def list_links(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each family pair, emit every matching pair of set ids once, with overlap and union."""
    for batch in batches:
        for left, right, overlaps, adjacency in _compare_families(similarity, batch):
            rows, columns = np.nonzero(adjacency)
            pair_overlaps = overlaps[rows, columns]
            union_sizes = left.sizes[rows] + right.sizes[columns] - pair_overlaps
            pair_ids = [left.set_ids[rows], right.set_ids[columns]]
            yield pa.record_batch(
                [*pair_ids, pair_overlaps, union_sizes], ["a", "b", "overlap", "union"]
            )


def sum_up_links(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each family pair, aggregate the matches into one row per matched set.

    Each row has the `set_id`, the number of documents it matches (`links`), and a `root` that
    identifies its connected component within the family pair.
    """
    for batch in batches:
        summaries = [
            _summarize_links(left, right, adjacency)
            for left, right, _, adjacency in _compare_families(similarity, batch)
            if adjacency.any()
        ]
        if summaries:
            yield pa.record_batch(
                list(np.hstack(summaries)), ["set_id", "links", "root"]
            )


def _compare_families(
    similarity: JaccardSimilarity, batch: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield each family pair with its overlap and adjacency matrices.

    A null `right` compares the left family with itself.
    """
    for left_row, right_row in zip(batch["left"], batch["right"]):
        left = Family.from_arrow(left_row)
        right = Family.from_arrow(right_row) if right_row.is_valid else left
        overlaps = left.overlaps(right)
        adjacency = overlaps >= similarity.needed_overlap(
            left.sizes[:, None], right.sizes
        )
        yield left, right, overlaps, (
            np.triu(adjacency, 1) if right is left else adjacency
        )


def _summarize_links(left: Family, right: Family, adjacency: np.ndarray) -> np.ndarray:
    sentinel = np.iinfo(np.int64).max
    left_roots, previous_roots = left.set_ids, None
    while not np.array_equal(left_roots, previous_roots):
        previous_roots = left_roots
        right_roots = np.where(adjacency, left_roots[:, None], sentinel).min(axis=0)
        left_roots = np.where(adjacency, right_roots, sentinel).min(axis=1)
    summary = np.hstack(
        (
            [left.set_ids, adjacency @ right.copies, left_roots],
            [right.set_ids, left.copies @ adjacency, right_roots],
        )
    )
    return summary[:, summary[1] > 0]


def _to_record_batch(families: list[Family]) -> pa.RecordBatch:
    int_list_type = pa.list_(pa.int64())
    field_types = dict.fromkeys(("set_ids", "copies", "leader"), int_list_type)
    field_types |= dict.fromkeys(("added", "removed"), pa.list_(int_list_type))
    return pa.record_batch(
        {
            name: pa.array([getattr(x, name) for x in families], dtype)
            for name, dtype in field_types.items()
        }
    )
