"""Tests for configuration validation and the command-line interface."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rowferry.cli import main
from rowferry.plans.catalog import all_queries
from rowferry.reports import REPORTS
from rowferry.sites import load_site
from rowferry.sources.store import Store, append
from rowferry.streaming.dedup import FIRST_DELIVERIES
from rowferry.streaming.row_state import row_feed_table
from rowferry.tables import MESSAGES, OUTBOX
from tests.support.builders import (
    NOW,
    event,
    frame,
    messages,
    outbox,
    read_sorted,
    make_writes,
)
from tests.support.compare import to_tuples

EXAMPLE_CONFIG = (Path(__file__).parents[1] / "examples" / "site.toml").read_text()


@pytest.fixture
def config(tmp_path, monkeypatch):
    """Return a factory that writes the example config with a substring replaced and returns its path."""
    monkeypatch.setenv("REPLICATION_ROOT", str(tmp_path))

    def write_config(old="", new=""):
        path = tmp_path / f"site-{len(list(tmp_path.glob('*.toml')))}.toml"
        path.write_text(EXAMPLE_CONFIG.replace(old, new))
        return str(path)

    return write_config


def run(config_path, *arguments):
    main(["--config", config_path, *map(str, arguments)])


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ('contour = "contour_a"', 'contour = " "', "contour must not be empty"),
        ('database = "main_db"', "", "lacks"),
        ("[retry]", "[retries]", "unknown settings"),
        ("batch_size = 100", "batch_size = 0", "batch_size must be at least 1"),
        ("batch_size = 100", "batchsize = 100", "batchsize"),
        (
            "enforce_foreign_keys = false",
            "max_batch_messages = 0",
            "max_batch_messages must be at least 1",
        ),
        ('start = "earliest"', 'start = "middle"', "start must be one of"),
        ('policy = "last_write_wins"', 'policy = "first"', "policy must be one of"),
        ('mode = "periodic"', 'mode = "nightly"', "mode of products"),
        ('keys = ["order_id", "item_id"]', 'keys = ["line"]', "key of order_items"),
        ("[tables.users]", "[tables.processed_events]", "service table"),
        ("[tables.users]", '[tables."users; DROP TABLE users"]', "plain identifier"),
        ("${REPLICATION_ROOT}", "${NOT_SET_ANYWHERE}", "NOT_SET_ANYWHERE"),
    ],
)
def test_invalid_config_fails_fast(spark, config, capsys, old, new, complaint):
    with pytest.raises(SystemExit):
        run(config(old, new), "consume")
    assert complaint in capsys.readouterr().err


def test_lists_all_queries_and_writes_query_output(spark, odd_dir, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["--output", str(tmp_path / "totals"), "query", "outbox_totals", odd_dir])
    assert spark.read.parquet(str(tmp_path / "totals")).first().total_events == 450


def test_write_propagates_to_target_site_feeds_and_reports(
    spark, config, tmp_path, capsys
):
    source_config = config()
    target_config = config("contour_a", "contour_b")
    spark.sql("SELECT 1 id, 'old' name, 'dropped' undeclared").write.parquet(
        str(tmp_path / "dump" / "users")
    )
    make_writes(
        spark, ("UPDATE", {"id": 1, "name": "new"}), table="users"
    ).write.parquet(str(tmp_path / "writes"))
    for path in (source_config, target_config):
        run(path, "enrol", tmp_path / "dump" / "{table}")
    run(source_config, "capture", tmp_path / "writes")
    run(source_config, "enrol", tmp_path / "dump" / "{table}")
    run(source_config, "publish")
    run(target_config, "feed-rows", "users", tmp_path / "feeds")
    run(target_config, "feed-events", tmp_path / "feeds")
    run(target_config, "consume")

    feeds = Store(spark, str(tmp_path / "feeds"))
    for site in (load_site(spark, source_config), load_site(spark, target_config)):
        assert read_sorted(site.store, site.spec("users"), "name", "version") == [
            ("new", 2)
        ]
    assert read_sorted(
        feeds, row_feed_table(site.spec("users")), "outcome", "row.name"
    ) == [("updated", "new")]
    assert read_sorted(feeds, FIRST_DELIVERIES, "operation") == ["UPDATE"]

    run(target_config, "watch-conflicts", "contour_a")
    run(target_config, "watch-health")
    assert "users_changes" in capsys.readouterr().out
    with ThreadPoolExecutor(4) as pool:
        counts = dict(
            zip(
                REPORTS,
                pool.map(
                    lambda report: len(report(site, NOW).collect()), REPORTS.values()
                ),
            )
        )
    assert (
        counts["health"],
        counts["consumer-lag"],
        counts["lost-events"],
        counts["backlog"],
    ) == (4, 1, 0, 0)


def test_recovery_and_maintenance_commands(spark, config, tmp_path):
    path = config()
    old_snapshot = tmp_path / "old"
    new_snapshot = tmp_path / "new"
    store = load_site(spark, path).store
    spark.sql("SELECT 1L id, 'a' name, 1L version").write.parquet(str(old_snapshot))
    spark.sql("SELECT 1L id, 'b' name, 2L version").write.parquet(str(new_snapshot))
    run(path, "capture-diff", "users", old_snapshot, new_snapshot)
    run(path, "back-up-outbox", tmp_path / "backup")
    run(path, "publish")
    run(
        path,
        "recover",
        "users",
        old_snapshot,
        "2024-01-01",
        "9999-01-01",
        tmp_path / "recovered",
    )
    assert spark.read.parquet(str(tmp_path / "recovered")).first().name == "b"

    run(path, "clean-up", "--outbox-days", 0, "--dry-run")
    assert read_sorted(store, OUTBOX, "published") == [True]
    run(path, "purge-published", "--days", 0)
    assert read_sorted(store, OUTBOX, "published") == []
    run(path, "restore-outbox", tmp_path / "backup")
    run(path, "compact")
    assert read_sorted(store, OUTBOX, "published") == [False]


def test_new_site_initial_sync_checksums_and_orphan_quarantine(
    spark, config, tmp_path, capsys
):
    source_config = config()
    target_config = config("contour_a", "contour_c")
    spark.sql("SELECT 1 id, 404 referrer_id").write.parquet(
        str(tmp_path / "dump" / "users")
    )
    spark.sql("SELECT 7 id").write.parquet(str(tmp_path / "dump" / "products"))
    run(source_config, "enrol", tmp_path / "dump" / "{table}")
    run(source_config, "publish-whole", "users")
    run(source_config, "poll")
    run(target_config, "initial-sync")
    run(source_config, "--output", tmp_path / "sums", "checksums", "users")

    def count_mismatched_ranges(name):
        run(
            target_config,
            "--output",
            tmp_path / name,
            "checksums",
            "users",
            "--compare-with",
            tmp_path / "sums",
        )
        return spark.read.parquet(str(tmp_path / name)).count()

    site = load_site(spark, target_config)
    assert (
        count_mismatched_ranges("before"),
        read_sorted(site.store, site.spec("products"), "id"),
    ) == (0, [7])
    run(target_config, "quarantine")
    assert count_mismatched_ranges("after") == 1
    run(target_config, "show", "quarantine")
    run(target_config, "redrive")
    run(target_config, "reread", "2024-01-01")
    run(target_config, "report", "health")
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("quarantined_at", "duplicate", "error_rate"))


def test_requeues_outbox_rows_with_expired_messages(spark, config):
    path = config()
    store = load_site(spark, path).store
    store.commit(append(OUTBOX, outbox(spark, [1, 2], table_name="users")))
    run(path, "publish")
    run(path, "requeue-undelivered", "2024-01-01")
    run(path, "requeue", 2, 2)
    assert read_sorted(store, OUTBOX, "id", "published") == [(1, True), (2, False)]
    run(path, "expire-messages", "--days", 0)
    run(path, "requeue-undelivered", "2024-01-01")
    assert read_sorted(store, OUTBOX, "published") == [False, False]


def test_serve_captures_publishes_and_consumes_until_a_service_stops(
    spark, config, tmp_path
):
    path = config()
    site = load_site(spark, path)
    make_writes(spark, ("INSERT", {"id": 1}), table="users").write.parquet(
        str(tmp_path / "writes")
    )
    incoming_df = messages(
        spark, [event("INSERT", 2, table="users")], topic="users_changes"
    )
    site.topics.store.commit(append(MESSAGES, incoming_df))

    def is_caught_up():
        return (
            read_sorted(site.store, site.spec("users"), "id") == [1, 2]
            and site.topics.read().count() == 2
        )

    with ThreadPoolExecutor(1) as pool:
        serve_future = pool.submit(run, path, "serve", tmp_path / "writes")
        deadline = time.monotonic() + 180
        while not (
            serve_future.done() or is_caught_up() or time.monotonic() > deadline
        ):
            time.sleep(1)
        for query in spark.streams.active[:1]:
            query.stop()
    serve_future.result()
    assert is_caught_up() and not spark.streams.active


def test_schema_evolution_failover_and_runbook_commands(
    spark, config, tmp_path, capsys
):
    path = config()
    site = load_site(spark, path)
    incoming_df = messages(
        spark,
        [event("INSERT", 1, 4, table="users", name="a", tier="gold")],
        topic="users_changes",
    )
    site.topics.store.commit(append(MESSAGES, incoming_df))
    update = ("UPDATE", {"id": 1, "name": "b", "tier": "lead"})
    make_writes(spark, update, table="users").write.parquet(str(tmp_path / "writes"))
    run(path, "add-columns", '{"users": {"tier": "string"}}')
    run(path, "take-over", tmp_path / "writes")
    site = load_site(spark, path)
    assert read_sorted(site.store, site.spec("users"), "version", "tier") == [
        (5, "lead")
    ]

    def run_and_collect(name, *arguments):
        run(path, "--output", tmp_path / name, *arguments)
        return to_tuples(spark.read.parquet(str(tmp_path / name)))

    assert [run_and_collect(key, "loop-check", "users", key) for key in "12"] == [
        [(1,)],
        [(0,)],
    ]
    summary = run_and_collect(
        "summary", "runbook", "--reports", "update_diffs", "--watch", "users.tier"
    )
    assert summary == [("update_diffs", "users", "1", 5, NOW, "gold", "lead")]
    for name, as_of, expected in (
        ("stale-backlog", "2024-05-02", [("users", 1, NOW)]),
        ("recent-activity", "2024-05-01T12:30", [("users", 1, 1)]),
        ("operation-distribution", "2024-05-02", [("users", "UPDATE", 1, 1)]),
        ("record-event-count", "2024-05-02", [("users", "1", 1, 0, 1, 0, 1)]),
        ("update-diffs", "2024-05-02", [(1, "1", "a", "b", 5, NOW)]),
    ):
        assert run_and_collect(name, "report", name, "--as-of", as_of) == expected
    assert [
        row[1] for row in run_and_collect("sizes", "report", "service-table-sizes")
    ] == [1, 1]

    run(path, "reclaim-storage")
    assert f"{tmp_path}/topics/commits/0000000001\n" in capsys.readouterr().out
