"""Double-array trie with vectorized search (Aoe, "An efficient digital search algorithm", 1989)."""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

_MAX_PLACEMENT_ATTEMPTS = 64


class DoubleArrayTrie:
    """A trie where node s has a child for symbol c at `base[s] + c` if `check` there equals s."""

    def __init__(self, values: Mapping[str, int]):
        """Build the trie from a mapping of non-empty keys to non-negative values."""
        chars_by_frequency = [
            char for char, _ in Counter("".join(values)).most_common()
        ]
        symbols = {char: symbol for symbol, char in enumerate(chars_by_frequency, 1)}
        # The last entry stays 0, the symbol for characters that do not appear in any key.
        self._symbols = np.zeros(
            max(map(ord, chars_by_frequency), default=0) + 2, np.int32
        )
        self._symbols[[ord(char) for char in chars_by_frequency]] = list(
            symbols.values()
        )

        allocator = _SlotAllocator()
        base, check, value = {}, {}, {}
        queue = [(0, 0, list(values))]
        for node, depth, keys in queue:
            branches = defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    value[node] = values[key]
                else:
                    branches[symbols[key[depth]]].append(key)
            if branches:
                base[node] = allocator.claim(sorted(branches))
            for symbol, child_keys in branches.items():
                check[base[node] + symbol] = node
                queue.append((base[node] + symbol, depth + 1, child_keys))

        size = max(base.values(), default=0) + len(symbols) + 1
        self._base = _as_array(base, size, 0)
        self._check = _as_array(check, size, -1)
        self._value = _as_array(value, size, -1)

    def occurrences(
        self, code_points: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of every key found in `code_points`, shortest first.

        A key that starts at position i must end by `limits[i]`. Traversal is vectorized across all
        start positions.
        """
        symbols = self._symbols.take(code_points, mode="clip")
        starts = ends = np.arange(len(code_points), dtype=np.int32)
        nodes = np.zeros(len(code_points), np.int32)
        matches = [(starts[:0], ends[:0], nodes[:0])]
        while len(starts):
            children = self._base.take(nodes) + symbols.take(ends)
            valid = np.flatnonzero(self._check.take(children) == nodes)
            starts = starts.take(valid)
            ends = ends.take(valid) + 1
            nodes = children.take(valid)
            values = self._value.take(nodes)
            terminal = np.flatnonzero(values >= 0)
            matches.append(
                (starts.take(terminal), ends.take(terminal), values.take(terminal))
            )
            in_bounds = np.flatnonzero(ends < limits.take(starts))
            starts = starts.take(in_bounds)
            ends = ends.take(in_bounds)
            nodes = nodes.take(in_bounds)
        return tuple(map(np.concatenate, zip(*matches)))


class _SlotAllocator:
    """First-fit slot allocator for each node's children."""

    def __init__(self):
        self._taken = bytearray(b"\1")
        self._crowded_until = 0

    def claim(self, symbols: list[int]) -> int:
        """Allocate slot `base + symbol` for each of the ascending `symbols` and return the base."""
        slot = max(symbols[0], self._crowded_until if len(symbols) > 1 else 0)
        attempts = 0
        while True:
            free_slot = self._taken.find(0, slot)
            slot = free_slot if free_slot >= 0 else max(slot, len(self._taken))
            base = slot - symbols[0]
            self._taken.extend(bytes(max(0, base + symbols[-1] + 1 - len(self._taken))))
            if not any(self._taken[base + symbol] for symbol in symbols):
                break
            slot, attempts = slot + 1, attempts + 1
        if attempts > _MAX_PLACEMENT_ATTEMPTS:
            self._crowded_until = slot
        for symbol in symbols:
            self._taken[base + symbol] = 1
        return base


def _as_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
