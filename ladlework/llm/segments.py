"""Maximal-scoring segments of a score sequence and their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Segment(NamedTuple):
    """An inclusive range of positions, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


def maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal-scoring segments: the best segment and, recursively, those of the remainder.

    `positive_steps` yields, in order, the position of each positive score with the cumulative score
    before and after it. Runs in linear time, because every segment points to the nearest earlier
    one with a lower starting cumulative score (Ruzzo and Tompa, "A linear time algorithm for
    finding all maximal scoring subsequences", 1999).
    """
    segments: list[Segment] = []
    prev_lower: list[int] = []
    for last, before, after in positive_steps:
        first = last
        candidate = len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate].before >= before:
                candidate = prev_lower[candidate]
            if candidate < 0 or segments[candidate].after >= after:
                break
            first = segments[candidate].first
            before = segments[candidate].before
            merge_start = candidate
            candidate = prev_lower[candidate]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(Segment(first, last, before, after))
        prev_lower.append(candidate)
    return segments


@dataclass(frozen=True)
class NullDistribution:
    """The distribution of segment scores under the null hypothesis.

    The number of segments scoring at least s in n positions is Poisson with mean
    `n * exp(log_rate - decay * s)`, so the maximum score follows a Gumbel distribution (Karlin and
    Altschul, "Methods for assessing the statistical significance of molecular sequence features",
    1990).
    """

    decay: float
    log_rate: float

    def surprise(self, score: Column, sequence_length: Column) -> Column:
        """Return the negative log probability that the best segment scores at least `score`."""
        log_expected = F.log(sequence_length) + self.log_rate - self.decay * score
        # In the far tail the p-value equals the expected count; stay in log space to avoid underflow.
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )
