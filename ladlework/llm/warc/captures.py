"""Join the request, response and metadata records of each fetch into one nested row."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName, as_column
from ladlework.llm.columns import pack_columns, unpack_columns
from ladlework.operators.joins import skew_safe_join
from ladlework.sources.scratch import materialize

RECORDS_PER_ROW = 1000

_ANSWERS = ("response", "revisit", "resource")
_COMPANIONS = ("request", "metadata")
_DETAILS = (
    "date",
    "record_id",
    "record_type",
    "target_uri",
    "refers_to",
    "first_line",
    "fields",
    "payload_bytes",
    "payload_digest",
    "payload",
    "archive",
)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `part`, `response`, `requests` and `metadata`.

    A capture is identified by the id of its response, revisit or resource record. Each request or
    metadata record is assigned to the nearest capture by concurrent-to links, followed in either
    direction and across files; ties go to the smallest id. A record linked to no capture gets its
    own row with a null `response`. Arrays are sorted by date and id.

    Records are deduplicated by id, and missing ids are generated from a content hash. Other record
    types and columns are dropped. A capture with more than `RECORDS_PER_ROW` request and metadata
    records is split into extra rows with `part` 1, 2 and so on; only part 0 has the response.
    """
    fallback_id = F.concat(F.lit("urn:md5:"), F.md5(F.to_json(F.struct(*_DETAILS))))
    capture_records = materialize(
        records.filter(F.col("record_type").isin(*_ANSWERS, *_COMPANIONS))
        .select(*_DETAILS, "concurrent_to")
        .withColumn("record_id", F.coalesce("record_id", fallback_id))
    )
    assigned = skew_safe_join(
        capture_records, _resolve_capture_ids(capture_records), ["record_id"], "left"
    ).select(
        F.coalesce("capture_id", "record_id").alias("capture_id"),
        F.zeroifnull("part").alias("part"),
        F.struct(*_DETAILS).alias("record"),
    )

    def get_distinct_records(*record_types: str) -> Column:
        matching = F.filter(
            "records", lambda record: record.record_type.isin(*record_types)
        )
        ids = matching.record_id
        return F.filter(
            matching, lambda record, i: F.array_position(ids, record.record_id) == i + 1
        )

    return (
        assigned.groupBy("capture_id", "part")
        .agg(F.sort_array(F.collect_set("record")).alias("records"))
        .select(
            "capture_id",
            "part",
            F.get(get_distinct_records(*_ANSWERS), 0).alias("response"),
            get_distinct_records("request").alias("requests"),
            get_distinct_records("metadata").alias("metadata"),
        )
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the `response` and `metadata` that each revisit refers to.

    The column is null for other captures, and when the original is not in the input. `captures` is
    scanned several times, so materialize it first.
    """
    packed = pack_columns(captures, refers_to=F.col("response.refers_to"))
    referenced_ids = materialize(packed.select("refers_to").dropna().distinct())
    candidates = captures.filter(F.col("part") == 0).select(
        F.col("capture_id").alias("refers_to"),
        F.struct("response", "metadata").alias("original"),
    )
    originals = materialize(
        skew_safe_join(candidates, referenced_ids, ["refers_to"], "left_semi")
    )
    resolved = skew_safe_join(packed, originals, ["refers_to"], "left")
    return unpack_columns(resolved, original=F.col("original"))


def field_value(records: ColumnOrName, name: str) -> Column:
    """Return the first value of field `name` (case-insensitive) in an array of nested records."""
    fields = F.flatten(as_column(records).fields)
    return F.get(
        F.filter(fields, lambda field: F.lower(field["name"]) == name.lower()), 0
    ).value


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each linked `record_id` to a `capture_id` and `part` by breadth-first search."""
    is_response = F.col("record_type").isin(*_ANSWERS)
    response_ids = materialize(
        records.filter(is_response).select("record_id").distinct()
    )
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("neighbour")
    )
    edges = directed_edges.union(directed_edges.select("neighbour", "record_id"))
    current_level = response_ids.withColumn("capture_id", F.col("record_id"))
    levels = [current_level.limit(0)]
    while not current_level.isEmpty():
        edges = materialize(
            skew_safe_join(edges, current_level, ["record_id"], "left_anti")
        )
        frontier = current_level.withColumnRenamed("record_id", "neighbour")
        current_level = materialize(
            skew_safe_join(edges, frontier, ["neighbour"])
            .groupBy("record_id")
            .agg(F.min("capture_id").alias("capture_id"))
        )
        levels.append(current_level)

    assignments = reduce(DataFrame.unionByName, levels)
    capture_sizes = assignments.groupBy("capture_id").count()
    oversized_captures = materialize(
        capture_sizes.filter(F.col("count") > RECORDS_PER_ROW)
    )
    part = F.pmod(F.hash("record_id"), F.ceil(F.col("count") / RECORDS_PER_ROW)).cast(
        "int"
    )
    return materialize(
        skew_safe_join(assignments, oversized_captures, ["capture_id"], "left").select(
            "record_id", "capture_id", part.alias("part")
        )
    )
