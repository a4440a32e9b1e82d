"""Tests for strict message decoding and validation. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from rowferry.functions.images import extract_image_amount
from rowferry.operators.decode import decode_and_validate, dispatch_tables
from rowferry.plans.shop import ORDERS, SPECS
from tests.support.builders import event, messages
from tests.support.compare import to_tuples


def decode_column(spark, payloads, column):
    """Decode the payloads and return the value of the given column for each one."""
    events_df = decode_and_validate(messages(spark, payloads), SPECS).orderBy(
        "msg_offset"
    )
    return [row[0] for row in to_tuples(events_df.select(column))]


def order_with(members: str) -> str:
    return (
        '{"event_id":"e","table":"orders","operation":"UPDATE","primary_key":{"id":1},"after":{'
        + members
        + "}}"
    )


def test_payload_must_be_a_single_strict_json_object(spark):
    valid = ["{}", ' {"table":null}\r\n', '{"other":[1,{"x":2}]}']
    malformed = [None, "", "null", "[{}]", "{} x", "{}{}", "{}]", "{},1]"]
    malformed += ["{'a':1}", '{"a":1,}', '{"a":NaN}', '{"a":"\t"}']
    assert decode_column(spark, valid + malformed, "malformed") == [False] * len(
        valid
    ) + [True] * len(malformed)


def test_wrong_field_type_marks_message_malformed(spark):
    fields = {
        "event_id": 5,
        "timestamp": 5,
        "source": {"contour": 5},
        "table": [],
        "primary_key": "{}",
        "after": [1],
    }
    assert all(
        decode_column(
            spark,
            (json.dumps({name: value}) for name, value in fields.items()),
            "malformed",
        )
    )


def test_timestamps_require_timezone_and_valid_date_and_truncate_to_microseconds(spark):
    timestamps = {
        "2024-02-29T23:59:59.123456999+03:00": datetime(
            2024, 2, 29, 20, 59, 59, 123456, UTC
        ),
        "2024-01-01T00:00:00Z": datetime(2024, 1, 1, tzinfo=UTC),
        "2024-01-01T23:00:00+23:00": datetime(2024, 1, 1, tzinfo=UTC),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1, tzinfo=UTC),
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T00:00:00": None,
        "2024-01-01T00:00:00+0300": None,
        "2024-01-01T00:00:00+03:60": None,
        "2024-01-01T00:00:00Z\n": None,
    }
    assert decode_column(
        spark, (json.dumps({"timestamp": text}) for text in timestamps), "event_time"
    ) == list(timestamps.values())


def test_non_numeric_version_defaults_to_zero_without_rejection(spark):
    versions = {
        "5": 5,
        "5.9": 5,
        "-5.9": -5,
        "2e1": 20,
        '"5"': 0,
        "true": 0,
        "null": 0,
        str(2**63): 0,
    }
    payloads = [order_with(f'"version":{text}') for text in versions]
    assert decode_column(spark, payloads, "version") == list(versions.values())
    assert not any(decode_column(spark, payloads, "reject_reason"))


def test_versions_are_truncated_exactly_in_any_numeric_notation(spark):
    versions = {
        "9007199254740993e0": 2**53 + 1,
        "5." + "9" * 40: 5,
        "-0.0001234E+6": -123,
        "1e-400": 0,
        "0e999": 0,
    }
    versions |= {
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": 0,
        "1" * 1_100: 0,
        "1e400": 0,
    }
    for image, other_field in (
        ("after", '"before":{"version":9007199254740992e0}'),
        ("before", '"version":1e0'),
    ):
        payloads = (
            f'{{{other_field},"{image}":{{"version" : {text}}}}}' for text in versions
        )
        assert decode_column(spark, payloads, "version") == list(versions.values())


def test_ignored_fields_may_be_deeply_nested_or_oversized_but_must_be_valid_json(spark):
    def make_payload(value, depth=1_100):
        return '{"other":' + '["]",' * depth + value + "]" * depth + ',"event_id":"e"}'

    valid = [
        make_payload("1"),
        make_payload("1" * 1_100, 1),
        make_payload("0." + "1" * 100_000, 1),
    ]
    valid.append(make_payload(f'{{"{"é" * 60_000}":1}}', 1))
    malformed = [
        make_payload("1,"),
        make_payload("[1"),
        make_payload(f'{{"{"n" * 60_000}\t":1}}', 1),
        '1],"list":[' + make_payload("1", 9_000),
    ]
    assert decode_column(spark, valid + malformed, "event_id") == ["e"] * len(valid) + [
        None
    ] * len(malformed)


def test_version_falls_back_to_before_image_only_when_after_image_is_null(spark):
    payloads = [
        '{"before":{"version":4},"after":{}}',
        '{"before":{"version":4},"after":null}',
    ]
    assert decode_column(spark, payloads, "version") == [0, 4]


def test_keys_are_exact_integers(spark):
    keys = {
        str(2**53 + 1): str(2**53 + 1),
        "-0": "0",
        "1.0": None,
        "1e0": None,
        '"1"': None,
        str(2**63): None,
    }
    assert decode_column(
        spark, ('{"primary_key":{"id":' + text + "}}" for text in keys), "row_key"
    ) == list(keys.values())


def test_row_images_must_match_table_schema(spark):
    reasons = {
        '"tags":["a",null],"shipping":{"city":null,"floor":3},"total":7': None,
        '"Note":null,"total":"7"': "unknown_column",
        '"total":"7"': "bad_value",
        '"total":999999999999.995': "bad_value",
        '"total":1e400': "bad_value",
        '"user_id":7.0': "bad_value",
        '"tags":[1]': "bad_value",
        '"shipping":{"postcode":7}': "bad_value",
    }
    assert decode_column(spark, map(order_with, reasons), "reject_reason") == list(
        reasons.values()
    )


def test_oversized_and_deeply_nested_values_do_not_fail_the_job(spark):
    def make_nested_array(depth):
        return "[" * depth + "]" * depth

    reasons = {
        f'"note":"{"x" * 21_000_000}"': None,
        f'"version":{make_nested_array(990)}': None,
        f'"note":{make_nested_array(990)}': "bad_value",
        f'"version":{make_nested_array(1_490)}': None,
        '"note":' + '{"a":' * 1_490 + "1" + "}" * 1_490: "bad_value",
        f'"note":{make_nested_array(100_000)}': "bad_value",
        f'"note":{make_nested_array(100_000)[:-1]}': "malformed",
        f'"total":{"9" * 900}': "bad_value",
    }
    assert decode_column(spark, map(order_with, reasons), "reject_reason") == list(
        reasons.values()
    )


def test_amounts_are_rounded_half_away_from_zero(spark):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        "1005e-3": "1.01",
    }
    payloads = [order_with(f'"total":{text}') for text in amounts]
    assert decode_column(
        spark, payloads, extract_image_amount(col("after"), SPECS)
    ) == list(map(Decimal, amounts.values()))


def test_change_sets_preserve_arrays_and_structs_and_distinguish_missing_from_null(
    spark,
):
    payload = event(
        "UPDATE",
        1,
        table="orders",
        tags=["a", None],
        shipping={"city": "Oslo"},
        note=None,
    )
    change = dispatch_tables(
        decode_and_validate(messages(spark, [payload]), SPECS), SPECS
    )[ORDERS].first()
    assert (change.row.tags, tuple(change.row.shipping)) == (
        ["a", None],
        ("Oslo", None),
    )
    assert change.present_columns == ["id", "note", "shipping", "tags", "version"]
