"""Brute-force reference implementations for validating the distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def distance_matrix_metres(
    points_a: Iterable[tuple], points_b: Iterable[tuple]
) -> np.ndarray:
    """Return the great-circle distance matrix between two lists of (lat, lon) points."""
    a = np.radians(np.array(list(points_a), dtype=float).reshape(-1, 1, 2))
    b = np.radians(np.array(list(points_b), dtype=float).reshape(1, -1, 2))
    hav_delta = np.sin((b - a) / 2) ** 2
    haversine = (
        hav_delta[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav_delta[..., 1]
    )
    return 2 * 6_371_008.8 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> list[tuple]:
    """Return (node, smallest node in its component, component size) for each node."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    rows, visited = [], set()
    for start in sorted(nodes):
        if start in visited:
            continue
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        visited |= component
        rows += [(node, start, len(component)) for node in component]
    return rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def collect_sets_by_key(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a set of values per key."""
    grouped = defaultdict(set)
    for key, value in pairs:
        grouped[key].add(value)
    return grouped


def area_under_roc(labelled_scores: Iterable[tuple]) -> float:
    """Return ROC AUC for (label, score) rows: the probability a positive outscores a negative."""
    labels, scores = map(np.array, zip(*labelled_scores))
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return (margins > 0).mean() + (margins == 0).mean() / 2
