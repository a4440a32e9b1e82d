"""Tests that the regex fast paths cover typical JSON formatting and never change validation results.

The malformed and adversarial payloads are synthetic.
"""

from __future__ import annotations

from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import avg, col

from rowferry.functions import json_patterns
from rowferry.functions.images import case_by_table
from rowferry.operators.decode import decode_and_validate
from rowferry.operators.dedup import received_events
from rowferry.plans.shop import ORDERS, SPECS, ParquetExport
from tests.support import model
from tests.support.builders import messages
from tests.support.compare import assert_same_rows, records

NUMBERS = [
    sign + "9" * length for sign in ("", "-") for length in (1, 11, 12, 13, 18, 19, 40)
]
NUMBERS += [
    number + suffix
    for number in NUMBERS
    for suffix in (".0", ".994", ".995", "e0", "E+2", "e-400")
]
DATES = [
    f"{y}-{m:02}-{d:02}"
    for y, m, d in product((1900, 2024), range(14), (0, 1, *range(28, 33)))
]
TIMES_OF_DAY = [
    "00:00:00",
    "23:59:59.999999999999",
    "24:00:00",
    "12:60:00",
    "12:00:60",
    "1:00:00",
    "12:00:00.",
    "12:00",
]
ZONES = [
    "Z",
    "z",
    "",
    "+00:00",
    "-14:59",
    "+18:01",
    "-23:59",
    "+24:00",
    "+0100",
    "+01",
    "Z ",
]
TIMESTAMPS = [f'"{date}T12:00:00Z"' for date in DATES] + [
    f'"2024-01-01T{t}{z}"' for t, z in product(TIMES_OF_DAY, ZONES)
]
OTHER_VALUES = [
    "null",
    "true",
    '""',
    '"\\""',
    '"\\\\"',
    '"}}"',
    '"' + "\\n" * 20_000 + '"',
]
OTHER_VALUES += ["[]", "[null]", '["a", 1]', '[["a"]]']
OTHER_VALUES += [
    "{}",
    '{"city":"a"}',
    '{"city":1}',
    '{"city":null,"floor":1}',
    '{"after":{"id":1}}',
]


def compact_event(
    ending: str, source: str = '{"contour":"there"}', beginning: str = ""
) -> str:
    envelope = '"table":"orders","operation":"UPDATE","primary_key":{"id":1}'
    return f'{{"event_id":"e",{beginning}"source":{source},{envelope},{ending}}}'


def decode_with_model(spark, payloads):
    return model.decode_all(
        SimpleNamespace(**row) for row in records(messages(spark, payloads))
    )


def test_validation_matches_reference_model_for_all_columns_and_value_types(spark):
    values = NUMBERS + TIMESTAMPS + OTHER_VALUES
    suffixes = [
        f'"after":{{"{name}":{value}}}'
        for name, value in product([*ORDERS.columns, "other"], values)
    ]
    suffixes += [
        '"after":{"id":"bad"},"not \\"after":{"id":1}',
        '"after":{"id":"bad"},"trace":{"after":{"id":1}}',
        '"after":{"id":"bad"},"before":{"id":1}',
        '"after":{"id":1},"before":{"id":"bad"}',
    ]
    payloads = list(map(compact_event, suffixes))
    validated_df = decode_and_validate(messages(spark, payloads), SPECS).select(
        "msg_value", "reject_reason"
    )
    assert_same_rows(
        validated_df,
        ((event.raw, event.fault) for event in decode_with_model(spark, payloads)),
    )


@pytest.mark.parametrize("contour", ["here", "h.re", 'he"re \\E é'])
def test_only_local_origin_events_are_dropped_before_parsing(spark, contour):
    sources = [
        '{"contour":"here"}',
        '{"contour":"here2"}',
        '{"contour":"h\\u0065re"}',
        '{"contour":"he\\"re \\\\E é"}',
    ]
    prefixes = [
        "",
        '"trace":{"source":{"contour":"here"}},',
        '"note":"\\",\\"source\\":{\\"contour\\":\\"here\\"",',
    ]
    payloads = [
        compact_event('"after":{}', *parts) for parts in product(sources, prefixes)
    ]
    expected = [
        (event.raw,)
        for event in decode_with_model(spark, payloads)
        if event.contour != contour
    ]
    assert_same_rows(
        received_events(messages(spark, [*payloads, None]), SPECS, contour).select(
            "msg_value"
        ),
        expected,
    )


def test_most_sample_row_images_use_fast_path(spark, sample_dir):
    def matches_fast_path(spec):
        return col("msg_value").rlike(
            json_patterns.after_member(json_patterns.build_type_pattern(spec.schema))
        )

    upserts_df = (
        ParquetExport(spark, sample_dir).valid_events().filter("operation <> 'DELETE'")
    )
    assert (
        upserts_df.agg(
            avg(case_by_table(SPECS, matches_fast_path).cast("int"))
        ).first()[0]
        > 0.9
    )
