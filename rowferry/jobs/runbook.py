"""Operational reports on a live site's outbox and ledger, available individually or as one summary table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from rowferry.operators import inspection, outbox_reports
from rowferry.operators.frames import union_all
from rowferry.settings import utc_now
from rowferry.sources.outbox import read_outbox
from rowferry.sources.store import Snapshot
from rowferry.tables import LEDGER, TableSpec

# Maps summary columns to source expressions for each report. Unmapped columns use the defaults.
_SUMMARIES = {
    "stale_backlog": {"figure": "stale_count", "event_at": "oldest_event"},
    "recent_activity": {},
    "operation_distribution": {"item": "operation"},
    "record_event_count": {"item": "row_key"},
    "service_table_sizes": {"table_name": "service_table", "figure": "row_count"},
    "update_diffs": {
        "item": "string(id)",
        "figure": "new_version",
        "event_at": "created_at",
    },
}
_DEFAULTS = {
    "table_name": "table_name",
    "item": "''",
    "figure": "event_count",
    "event_at": "timestamp(null)",
}
RUNBOOK_REPORTS = tuple(_SUMMARIES)


@dataclass(frozen=True)
class Runbook:
    """Read-only reports that share one snapshot of a site, so their metrics are consistent.

    Attributes:
        watched: the table and string column shown by ``update_diffs``. Defaults to the first table and its first
            string column.
    """

    snapshot: Snapshot
    specs: Sequence[TableSpec]
    as_of: datetime = field(default_factory=utc_now)
    watched: tuple[TableSpec, str] | None = None

    def report(self, name: str) -> DataFrame:
        """Return the named report from ``RUNBOOK_REPORTS`` with all of its columns."""
        outbox = read_outbox(self.snapshot)
        match name:
            case "stale_backlog":
                return outbox_reports.stale_backlog(outbox, self.as_of)
            case "recent_activity":
                return outbox_reports.recent_activity(outbox, self.as_of)
            case "operation_distribution":
                return outbox_reports.operation_distribution(outbox)
            case "record_event_count":
                return inspection.record_event_count(outbox, self.specs)
            case "service_table_sizes":
                return outbox_reports.service_table_sizes(
                    outbox, self.snapshot.read(LEDGER)
                )
            case "update_diffs":
                return inspection.update_diffs(outbox, *self._watched())
        raise ValueError(f"the runbook's reports are: {', '.join(RUNBOOK_REPORTS)}")

    def summary(self, names: Sequence[str] = RUNBOOK_REPORTS) -> DataFrame:
        """Union the named reports in a common schema: table, ``item``, ``figure``, timestamp, and old and new text."""
        spec, column = self._watched()

        def normalize_report(name: str) -> DataFrame:
            is_diff_report = name == "update_diffs"
            exprs = (
                _DEFAULTS
                | _SUMMARIES.get(name, {})
                | ({"table_name": f"'{spec.name}'"} if is_diff_report else {})
            )
            exprs |= {
                col: col if is_diff_report else "string(null)"
                for col in (f"old_{column}", f"new_{column}")
            }
            columns = (expr(sql).alias(target) for target, sql in exprs.items())
            return self.report(name).select(lit(name).alias("report"), *columns)

        return union_all(map(normalize_report, names))

    def loop_check(self, table: str, row_key: str) -> DataFrame:
        """Return a single row with a record's outbox ``event_count``, which is 0 if it has no events."""
        table_events = read_outbox(self.snapshot).filter(F.col("table_name") == table)
        counts = inspection.record_event_count(table_events, self.specs).filter(
            F.col("row_key") == row_key
        )
        return counts.agg(zeroifnull(F.sum("event_count")).alias("event_count"))

    def _watched(self) -> tuple[TableSpec, str]:
        spec = self.specs[0]
        return self.watched or (
            spec,
            next(
                name for name, sql_type in spec.columns.items() if sql_type == "string"
            ),
        )
