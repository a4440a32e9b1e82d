"""Registry of read-only reports on a live site, keyed by CLI name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rowferry.jobs.runbook import RUNBOOK_REPORTS, Runbook
from rowferry.operators import (
    capacity,
    delivery_audits,
    health,
    inspection,
    log_audits,
    outbox_reports,
)
from rowferry.operators.dead_letters import build_retry_schedule
from rowferry.operators.decode import is_valid
from rowferry.operators.dedup import received_events
from rowferry.operators.foreign_keys import assign_load_waves, find_orphans
from rowferry.operators.offsets import filter_committed, consumer_lag
from rowferry.sites import Site
from rowferry.sources.outbox import current_rows
from rowferry.tables import (
    BATCH_LOG,
    CONSUMER_METRICS,
    DEAD_LETTERS,
    LEDGER,
    OFFSETS,
    OUTBOX,
)

Report = Callable[[Site, datetime], DataFrame]


def _health_report(site: Site, now: datetime) -> DataFrame:
    offsets, outbox = map(
        partial(current_rows, site.store.snapshot()), (OFFSETS, OUTBOX)
    )
    return health.health_alerts(
        site.events(), offsets, outbox, site.contour, site.consumer.settings.group, now
    )


def _retry_report(site: Site, now: datetime) -> DataFrame:
    dead_letters, ledger = map(site.store.snapshot().read, (DEAD_LETTERS, LEDGER))
    return build_retry_schedule(dead_letters, ledger, now, site.consumer.settings.retry)


def _latency_report(site: Site, _now: datetime) -> DataFrame:
    outbox, ledger = map(partial(current_rows, site.store.snapshot()), (OUTBOX, LEDGER))
    return health.latency_percentiles(outbox, site.received_events(), ledger)


def _lost_events_report(site: Site, _now: datetime) -> DataFrame:
    offsets, ledger, dead_letters = map(
        site.store.snapshot().read, (OFFSETS, LEDGER, DEAD_LETTERS)
    )
    committed = filter_committed(site.messages(), offsets, site.consumer.settings.group)
    return delivery_audits.find_lost_events(
        received_events(committed, site.specs, site.contour), ledger, dead_letters
    )


def _runbook_report(name: str, site: Site, now: datetime) -> DataFrame:
    return Runbook(site.store.snapshot(), site.specs, now).report(name)


REPORTS: dict[str, Report] = {
    "health": _health_report,
    "backlog": lambda site, _: outbox_reports.backlog_by_table_operation(site.outbox()),
    "publish-status": lambda site, _: outbox_reports.publish_status_by_table(
        site.outbox()
    ),
    "outbox-lag": lambda site, now: outbox_reports.outbox_lag(site.outbox(), now),
    "stuck-events": lambda site, now: outbox_reports.stuck_events(site.outbox(), now),
    "change-rate": lambda site, now: outbox_reports.change_rate(site.outbox(), now),
    "latest-events": lambda site, _: inspection.latest_events(
        site.outbox(), site.specs
    ),
    "column-diffs": lambda site, _: inspection.column_diffs(site.outbox(), site.specs),
    "row-history": lambda site, _: inspection.row_history(site.outbox(), site.specs),
    **{
        name.replace("_", "-"): partial(_runbook_report, name)
        for name in RUNBOOK_REPORTS
    },
    "batches": lambda site, _: site.store.read(BATCH_LOG),
    "consumer-lag": lambda site, _: consumer_lag(
        site.messages(), site.store.read(OFFSETS)
    ),
    "consumer-metrics": lambda site, _: site.store.read(CONSUMER_METRICS),
    "retries": _retry_report,
    "latency": _latency_report,
    "lost-events": _lost_events_report,
    "version-gaps": lambda site, _: delivery_audits.find_version_gaps(
        site.events().filter(is_valid())
    ),
    "schema-drift": lambda site, _: log_audits.detect_schema_drift(
        site.events(), site.specs, site.contour
    ),
    "hot-keys": lambda site, _: capacity.find_heavy_hitters(site.messages()),
    "orphans": lambda site, _: find_orphans(site.replicas()),
    "load-order": lambda site, _: assign_load_waves(site.replicas()),
}
