"""Change data capture and table replication between sites, on Spark."""

from rowferry.settings import ConsumerSettings, PublisherSettings, RetryPolicy
from rowferry.tables import TableSpec

__all__ = ["ConsumerSettings", "PublisherSettings", "RetryPolicy", "TableSpec"]
