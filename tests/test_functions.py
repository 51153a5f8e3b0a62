"""Tests for column expressions. The malformed payloads are synthetic test data."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from ladlework.functions.geo import (
    EARTH_RADIUS_METRES,
    distance_metres,
    point,
    to_rounded_miles,
)
from ladlework.functions.numbers import mean_as_text, decimal_product
from ladlework.functions.payload import (
    may_contain_any,
    extract_payload_fields,
    infer_payload_key_types,
    mask_payload_values,
    parse_string_array,
)
from ladlework.functions.text import clean_label, normalize_labels, normalize_place
from ladlework.functions.times import bucket_start, seconds_between, time_bucket

WELL_FORMED_PAYLOADS = [
    '{"event":"search","results":12,"recipe_id":"r-1"}',
    '{ "recipe_id": "r-1", "event": "view recipe" ,"retry":0 }',
    '{"event":"search","recipe_id":12345678901234567890123}',
    '{"page":"event","my_event":"no","recipe_id":""}',
    '{"banner":{"event":"no","event":1},"event":null,"flags":[true,{"a":[]}],"on":false}',
    '\n{"ev\\u0065nt" :\t"se\\u0061rch", "note":"\\"event\\":\\"no\\\\", "x\\":12":-1.5e3}\r\n',
    '{"event":"crème 🍞","quoted":"12","like":"{}","a:":"b","":"true"}',
    "{}",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    '"text"',
    '[{"event":"search"}]',
    "{'event':'search'}",
    '{"event":"search",}',
    '{"event":"search"} x',
    '{"event":"search"}]}',
    '{"event":"search"},{"event":"search"}',
    '{"event":"search"},{}]}',
    '{"event":"search"},{"__end_of_payload__":""}]} junk',
    '{"event":"search","results":NaN}',
    '{"event":"search","results":01}',
    '{"event":"line\nbreak"}',
]
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def generate_mutated_payloads(count):
    """Fuzz well-formed payloads by inserting, replacing or deleting up to two characters."""
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(WELL_FORMED_PAYLOADS)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ \n0a'])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_payload_parsing_matches_strict_json_parser(spark):
    long_trace = json.dumps({"trace": 'at "x"\n' * 10_000, "event": "client_error"})
    many_keys = json.dumps({f"key{i}": i for i in range(3000)})
    payloads = [
        *WELL_FORMED_PAYLOADS,
        *MALFORMED_PAYLOADS,
        long_trace,
        many_keys,
        *generate_mutated_payloads(8000),
    ]
    payload_col = F.col("payload")
    parsed_df = spark.createDataFrame(
        [(text,) for text in payloads], "payload string"
    ).select(
        payload_col,
        extract_payload_fields(payload_col, ["event", "recipe_id"]),
        infer_payload_key_types(mask_payload_values(payload_col)),
        may_contain_any(payload_col, "search"),
    )
    for text, fields, key_types, passes_prefilter in parsed_df.collect():
        expected = parse_strict_json_object(text)
        if expected is None:
            assert (fields, key_types) == (None, None), text
            continue
        for key in ("event", "recipe_id"):
            value = expected.get(key)
            assert fields[key] == (None if value is None else str(value)), text
        expected_types = [
            (key, TYPE_NAMES.get(type(value), "number"))
            for key, value in expected.items()
        ]
        assert key_types == expected_types, text
        assert passes_prefilter or expected.get("event") != "search", text


def test_duplicate_key_is_profiled_once(spark):
    assert evaluate_column(
        spark, infer_payload_key_types(F.lit('{"a":1,"a":"x"}'))
    ) == [("a", "number")]


def test_field_extraction_rejects_keys_with_special_characters(spark):
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        extract_payload_fields(F.lit("{}"), ["a|b"])


def test_normalization_trims_only_spaces_and_handles_unicode_case(spark):
    assert (
        evaluate_column(spark, normalize_place(F.lit("  peña straße\t  ")))
        == "PEÑA STRASSE\t "
    )
    assert evaluate_column(spark, clean_label(F.lit('" a "b"\t "'))) == "a b\t"
    assert evaluate_column(
        spark, normalize_labels(F.lit(["b", ' "b"', None, '""', "B"]))
    ) == ["B", "b"]


@pytest.mark.parametrize(
    "start, end, seconds",
    [
        ("2024-01-01 00:00:00.9", "2024-01-01 00:00:01.1", 1),
        ("2024-01-01 00:00:00.1", "2024-01-01 00:00:00.9", 0),
        ("2024-03-10 02:30:00", "2024-03-10 03:30:00", 3600),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5", 1),
    ],
)
def test_seconds_between(spark, start, end, seconds):
    timestamps = [F.lit(text).cast("timestamp_ntz") for text in (start, end)]
    assert evaluate_column(spark, seconds_between(*timestamps)) == seconds


def test_time_buckets_use_wall_clock_time_in_dst_gap(spark):
    bucket = time_bucket(
        F.lit("2024-03-10 02:59:59.999999").cast("timestamp_ntz"), "1 hour"
    )
    assert (
        evaluate_column(spark, bucket_start(bucket, "1 hour").cast("string"))
        == "2024-03-10 02:00:00"
    )


def test_distances(spark):
    def compute_distance(a, b):
        points = [
            point(*[F.lit(degrees).cast("double") for degrees in coords])
            for coords in (a, b)
        ]
        return evaluate_column(spark, distance_metres(*points))

    assert compute_distance((10, 20), (10, 20)) == 0
    assert compute_distance((10, None), (10, 20)) is None
    assert compute_distance((10, 20), (math.nan, 20)) is None
    assert compute_distance((-170, -12.3), (10, 12.3)) == pytest.approx(
        math.pi * EARTH_RADIUS_METRES
    )
    assert compute_distance((179.5, 0), (-179.5, 0)) == pytest.approx(
        compute_distance((0, 0), (1, 0))
    )
    assert evaluate_column(spark, to_rounded_miles(F.lit(2.5 * 1609))) == 3


def test_mean_as_text_preserves_precision_and_rounds_half_up(spark):
    values_df = spark.range(128).select(
        (F.col("id") == 0).cast("bigint").alias("value")
    )
    assert values_df.agg(mean_as_text("value")).first()[0] == "0.007813"
    large_product = decimal_product(F.lit(10**12), F.lit(10**12))
    assert evaluate_column(spark, mean_as_text(large_product)) == f"{10**24}.000000"


def test_parse_string_array_accepts_only_valid_json_arrays(spark):
    valid = {'["a", null, "\\"b\\\\", 1]': ["a", None, '"b\\', "1"], " [ ] ": []}
    invalid = [None, "", "null", '"a"', "{}", '["a"', '["a"] x', "['a']"]
    invalid += ['["a"],[]]}', '["a"],[""]]} x']
    input_df = spark.range(1).select(F.explode(F.lit([*valid, *invalid])).alias("text"))
    parsed_df = input_df.select("text", parse_string_array(F.col("text")))
    assert dict(parsed_df.collect()) == valid | dict.fromkeys(invalid)
