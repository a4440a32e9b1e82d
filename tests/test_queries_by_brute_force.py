"""Compare JSON-parsing and order-dependent queries with row-by-row reference implementations."""

from __future__ import annotations

import json
from decimal import Decimal
from types import SimpleNamespace

import pytest

from rowferry.plans.catalog import all_queries
from tests.support import brute_force, model
from tests.support.compare import assert_same_rows, records, to_tuples

# These queries return JSON strings whose formatting can vary, so separate tests below compare the parsed values.
JSON_QUERIES = ("capture_changes", "column_diffs")
QUERIES = [
    name
    for name in all_queries()
    if hasattr(brute_force, name) and name not in JSON_QUERIES
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_brute_force(query, result, data_dir):
    assert_same_rows(result, getattr(brute_force, query)(model.site_in(data_dir)))


@pytest.mark.parametrize("query", ["capture_changes"])
def test_captured_changes_contain_full_row_images(result, data_dir):
    actual = []
    for record in records(result):
        row = model.with_images(SimpleNamespace(**record))
        images = (
            image
            and model.cast_image(
                row.table_name,
                {name: image[name] for name in model.COLUMNS[row.table_name]},
            )
            for image in (row.old, row.new)
        )
        actual.append((*list(record.values())[:-1], *images))
    assert_same_rows(actual, brute_force.capture_changes(model.site_in(data_dir)))


@pytest.mark.parametrize("query", ["column_diffs"])
def test_column_diffs_compare_values_as_json(result, data_dir):
    def parse_json_value(text):
        return text and brute_force.json_value(json.loads(text, parse_float=Decimal))

    actual = [
        (*row, parse_json_value(old), parse_json_value(new))
        for *row, old, new in to_tuples(result)
    ]
    assert_same_rows(actual, brute_force.column_diffs(model.site_in(data_dir)))


@pytest.mark.parametrize("query", ["publisher_service"])
def test_publisher_service_sends_pending_rows_preserving_payload_and_per_key_order(
    result, data_dir
):
    messages = sorted(records(result), key=lambda message: message["outbox_id"])
    messages = [SimpleNamespace(**message) for message in messages]
    pending = model.site_in(data_dir).pending
    assert [message.outbox_id for message in messages] == [row.id for row in pending]
    assert len({message.event_id for message in messages}) == len(messages)
    assert len(
        {
            (message.topic, message.partition_no, message.msg_offset)
            for message in messages
        }
    ) == len(messages)

    for message, row in zip(messages, pending):
        primary_key = (
            dict(zip(model.key_names(row.table_name), map(int, row.key.split(":"))))
            if row.key
            else {}
        )
        images = {
            name: image
            for name, image in (("before", row.old), ("after", row.new))
            if image is not None
        }
        assert model.parse_object(message.msg_value) == {
            "event_id": message.event_id,
            "timestamp": "2024-01-31T00:00:00.000000Z",
            "source": {"contour": "contour_a", "database": "main_db"},
            "table": row.table_name,
            "operation": row.operation,
            "primary_key": primary_key,
            **images,
        }
        assert (message.topic, message.operation) == (
            f"{row.table_name}_changes",
            row.operation,
        )
        assert message.natural_key == (row.primary_key_value or row.key)
        assert (message.before_version, message.after_version) == (
            model.get_version(row.old),
            model.get_version(row.new),
        )

    for key_messages in brute_force.group_by(
        messages, lambda m: (m.topic, m.natural_key or m.event_id)
    ).values():
        offsets = [message.msg_offset for message in key_messages]
        assert offsets == sorted(offsets)
        assert len({message.partition_no for message in key_messages}) == 1
