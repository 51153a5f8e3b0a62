"""Exact edit-distance search for the closest known spelling, comparing only candidate pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlework.operators.joins import lookup_join
from ladlework.operators.ranking import first_per_group

_SEGMENT_JOIN_KEYS = ["_known_length", "_piece_number", "_piece"]


def find_closest_spellings(
    queries: DataFrame, vocabulary: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Match each `typed` string to the `known` string with the same keys and the fewest `edits`.

    Both inputs must hold distinct rows. Strings with no match within `max_edits` are dropped, and
    ties are broken by the lexicographically smallest string.

    Each known string is split into `max_edits + 1` segments. The edits must leave one segment
    intact and can shift it only by a bounded offset, so the inputs are joined on segments and
    Levenshtein distance is computed only for those candidates (Li, Deng, Wang and Feng,
    "Pass-Join", 2011).
    """
    num_segments = max_edits + 1
    index_segments = [
        _piece("known", F.length("known"), segment_id, num_segments, shift=0)
        for segment_id in range(num_segments)
    ]
    # Some intact segment has, on each side, at most as many edits as there are segments.
    probe_segments = [
        _piece(
            "typed", F.length("typed") - length_diff, segment_id, num_segments, shift
        )
        for segment_id in range(num_segments)
        for shift in range(-segment_id, segment_id + 1)
        for length_diff in range(
            shift - (max_edits - segment_id), shift + (max_edits - segment_id) + 1
        )
    ]
    index = vocabulary.select(*keys, "known", F.inline(F.array(*index_segments)))
    probes = queries.select(
        *keys, "typed", F.inline(F.array_distinct(F.array(*probe_segments)))
    )
    matches = (
        lookup_join(probes, index, [*keys, *_SEGMENT_JOIN_KEYS])
        .select(
            *keys,
            "typed",
            "known",
            F.levenshtein("typed", "known", max_edits).alias("edits")
        )
        .filter(F.col("edits") >= 0)
    )
    return first_per_group(matches, [*keys, "typed"], ["edits", "known"])


def _piece(
    text_column: str,
    known_length: Column,
    segment_id: int,
    num_segments: int,
    shift: int,
) -> Column:
    """Build a segment's join key, using the segment bounds for `known_length` offset by `shift`."""
    start = F.floor(known_length * segment_id / num_segments).cast("int")
    end = F.floor(known_length * (segment_id + 1) / num_segments).cast("int")
    segment = F.substring(text_column, start + shift + 1, end - start)
    values = [known_length, F.lit(segment_id), segment]
    return F.struct(
        *[value.alias(name) for value, name in zip(values, _SEGMENT_JOIN_KEYS)]
    )
