"""Tests that query plans scale to large tables: column pruning, predicate pushdown and no unnecessary shuffles."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col

from rowferry.operators.dedup import find_processed_ids
from rowferry.operators.foreign_keys import get_links
from rowferry.operators.joins import BROADCAST_KEY_BYTES_CONF, matching
from rowferry.operators.mixed import ROW_JOIN_KEYS
from rowferry.operators.offsets import (
    prune_by_min_offset,
    get_committed_positions,
    filter_unread,
)
from rowferry.operators.polling import poll_changes
from rowferry.plans import applying, consuming, monitoring
from rowferry.plans.shop import AS_OF, ORDER_ITEMS, PRODUCTS, SITE, USERS, ParquetExport
from rowferry.sources.store import append, merge
from rowferry.streaming.dedup import SEEN_EVENT_IDS
from rowferry.tables import LEDGER, MESSAGES, OFFSETS
from tests.support.compare import assert_same_rows
from tests.support.session import configured


@pytest.fixture
def export(spark, sample_dir):
    """Yield the sample export with size-based automatic broadcast joins disabled."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield ParquetExport(spark, sample_dir)


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def columns_read(df):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", explain_plan(df))
    ]


def pushed_filters(df):
    return " ".join(re.findall(r"PushedFilters: .*", explain_plan(df)))


def test_validation_parses_json_once_without_python_udfs_or_joins(spark, export):
    rejected_df = consuming.validate_events(spark, export.folder)
    assert explain_plan(rejected_df).count("from_json(") == 1
    assert not [
        name
        for name in plan_operators(rejected_df)
        if "Python" in name or "Join" in name
    ]


def test_outbox_report_prunes_payload_columns_and_pushes_down_filter(spark, export):
    stale_df = monitoring.stale_backlog(spark, export.folder)
    assert columns_read(stale_df) == [["table_name", "created_at", "published"]]
    assert "LessThan(created_at" in pushed_filters(stale_df)


def test_polling_cursor_is_pushed_down(export):
    assert "GreaterThan(updated_at" in pushed_filters(
        poll_changes(export.read(PRODUCTS), AS_OF)
    )


def test_committed_offsets_are_pushed_down_without_shuffling_messages(export):
    messages_df = export.read(MESSAGES)
    offsets_df = export.read(OFFSETS)
    unread_df = filter_unread(
        prune_by_min_offset(messages_df, get_committed_positions(offsets_df, SITE)),
        offsets_df,
        SITE,
    )
    assert "GreaterThanOrEqual(msg_offset" in pushed_filters(unread_df)
    assert "Exchange" not in plan_operators(unread_df)
    assert_same_rows(unread_df, filter_unread(messages_df, offsets_df, SITE))


def test_conflict_resolution_reads_only_key_and_version_columns(spark, export):
    assert ["id", "version"] in columns_read(
        applying.apply_last_write_wins(spark, export.folder)
    )


def test_foreign_key_scan_prunes_unused_columns_and_tables(export):
    links_df = get_links(export.replicas()).filter(col("table_name") == "orders")
    assert columns_read(links_df) == [["id", "user_id"]]


def test_small_key_sets_avoid_shuffle_and_large_key_sets_are_not_broadcast(
    spark, export
):
    replicas_df = export.replicas().frame
    keys_df = spark.sql(
        "VALUES ('users', '1'), ('orders', '2') AS wanted (table_name, row_key)"
    )
    assert "Exchange" not in plan_operators(
        matching(replicas_df, keys_df, ROW_JOIN_KEYS)
    )
    with configured(spark, {BROADCAST_KEY_BYTES_CONF: "10"}):
        assert "BroadcastExchange" not in plan_operators(
            matching(replicas_df, keys_df, ROW_JOIN_KEYS)
        )


def test_rows_without_matching_events_bypass_conflict_resolution(spark, export):
    plan = explain_plan(applying.apply_last_write_wins(spark, export.folder))
    # The last branch of the final union is just a scan anti-joined with the broadcast keys.
    assert re.search(
        r"^\+- Union.*^   \+- Project[^\n]*\n +\+- BroadcastHashJoin LeftAnti",
        plan,
        re.DOTALL | re.M,
    )


@pytest.mark.parametrize(
    ("keys", "pushed"), [(2, "EqualTo({},1)"), (5_000, "GreaterThanOrEqual({},0)")]
)
def test_batch_keys_are_pushed_down_to_replica_ledger_and_seen_id_scans(
    spark, export, keys, pushed
):
    store = export.new_store(USERS, ORDER_ITEMS, LEDGER)
    seen_ids_df = (
        export.read(LEDGER).withColumnRenamed("processed_at", "received_at").limit(5)
    )
    snapshot = store.commit(
        merge(USERS, export.read(USERS)), append(SEEN_EVENT_IDS, seen_ids_df)
    )
    batch_df = spark.range(keys).selectExpr("string(id) as event_id")
    for spec, key_expr, expected_scans in (
        (USERS, "event_id", 2),
        (ORDER_ITEMS, "event_id || ':1'", 1),
    ):
        matched_df = snapshot.named_rows(
            [spec],
            batch_df.selectExpr(
                f"'{spec.name}' as table_name", f"{key_expr} as row_key"
            ),
        )
        assert (
            pushed_filters(matched_df).count(pushed.format(spec.keys[0]))
            == expected_scans
        )
    for table in (LEDGER, SEEN_EVENT_IDS):
        assert pushed.format("event_id") in pushed_filters(
            find_processed_ids(snapshot.read(table), batch_df)
        )
