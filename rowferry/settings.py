"""Publisher and consumer settings, validated on construction before any data is read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

LAST_WRITE_WINS, SKIP, ERROR = CONFLICT_POLICIES = ("last_write_wins", "skip", "error")
EARLIEST, LATEST = START_POSITIONS = ("earliest", "latest")

# Session name used to write replicated changes; change capture ignores these writes.
REPLICATION_WRITER = "replicator_consumer"

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time. Used as the clock for live jobs."""
    return datetime.now(UTC)


def fixed_clock(instant: datetime) -> Clock:
    """Create a clock that always returns ``instant``, for reproducible runs."""
    return lambda: instant


def _require(condition: object, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff: the delay grows by ``multiplier`` after each failed attempt, up to ``max_wait_seconds``."""

    max_attempts: int = 5
    first_wait_seconds: float = 1.0
    max_wait_seconds: float = 30.0
    multiplier: float = 2.0

    def __post_init__(self) -> None:
        _require(self.max_attempts >= 1, "max_attempts must be at least 1")
        _require(self.multiplier >= 1, "multiplier must be at least 1")
        _require(
            0 < self.first_wait_seconds <= self.max_wait_seconds,
            "first_wait_seconds must be positive and at most max_wait_seconds",
        )

    @property
    def waits(self) -> list[float]:
        """The backoff delay in seconds after each attempt except the last."""
        delays, delay = [], self.first_wait_seconds
        for _ in range(self.max_attempts - 1):
            delays.append(delay)
            delay = min(delay * self.multiplier, self.max_wait_seconds)
        return delays


@dataclass(frozen=True)
class PublisherSettings:
    """Settings for publishing a site's changes.

    Attributes:
        contour: the site name, included in every event.
        database: the name of the source database.
        poll_interval_seconds: how often the service polls for new outbox rows.
        batch_size: the number of rows per batch. Each batch is marked as published atomically.
        batches_per_commit: the maximum number of batches published per commit; defaults to all pending batches.
            When set, each commit is recorded in the ``batch_log`` table.
    """

    contour: str
    database: str
    poll_interval_seconds: float = 1.0
    batch_size: int = 100
    batches_per_commit: int | None = None

    def __post_init__(self) -> None:
        _require(self.contour.strip(), "contour must not be empty")
        _require(self.database.strip(), "database must not be empty")
        _require(
            self.poll_interval_seconds > 0, "poll_interval_seconds must be positive"
        )
        _require(self.batch_size >= 1, "batch_size must be at least 1")
        _require(
            self.batches_per_commit is None or self.batches_per_commit >= 1,
            "batches_per_commit must be at least 1",
        )


@dataclass(frozen=True)
class ConsumerSettings:
    """Settings for consuming changes from other sites.

    Attributes:
        contour: the site name; events originating from this site are skipped.
        group: the consumer group under which offsets are committed.
        topics: the topics to read; defaults to all topics.
        start: the starting position for a group with no committed offsets.
        policy: how to resolve a conflict between an event and a stored row.
        enforce_foreign_keys: whether to defer changes that would orphan a row and retry them in later batches.
        retry: the retry policy for dead letters.
        dead_letter_topic: the topic that failures are published to, if the consumer is given topics to write to.
        max_batch_messages: the maximum number of messages the service processes per commit; defaults to all
            pending messages. The limit only defers work. When set, each commit is recorded in the ``batch_log`` table.
    """

    contour: str
    group: str
    topics: tuple[str, ...] | None = None
    start: str = EARLIEST
    policy: str = LAST_WRITE_WINS
    enforce_foreign_keys: bool = False
    retry: RetryPolicy = RetryPolicy()
    dead_letter_topic: str = "replication_dlq"
    max_batch_messages: int | None = None

    def __post_init__(self) -> None:
        _require(self.contour.strip(), "contour must not be empty")
        _require(self.group.strip(), "group must not be empty")
        _require(
            self.topics is None
            or (self.topics and not isinstance(self.topics, str) and all(self.topics)),
            "topics must be a list of one or more names",
        )
        _require(
            self.start in START_POSITIONS, f"start must be one of {START_POSITIONS}"
        )
        _require(
            self.policy in CONFLICT_POLICIES,
            f"policy must be one of {CONFLICT_POLICIES}",
        )
        _require(self.dead_letter_topic, "dead_letter_topic must not be empty")
        _require(
            self.max_batch_messages is None or self.max_batch_messages >= 1,
            "max_batch_messages must be at least 1",
        )
