"""Outbox operators for parsing row images and updating publish status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)

from rowferry.functions import json_values as J
from rowferry.functions.images import extract_image_key, extract_image_version
from rowferry.functions.reuse import built_once
from rowferry.operators.frames import with_pushdown_barrier, with_parsed_json
from rowferry.tables import DELETE, INSERT, OPERATIONS, UPDATE, TableSpec


@built_once
def is_pending() -> Column:
    """Return a predicate matching pending rows. A row with a null flag is neither pending nor published."""
    return ~col("published")


def pending(outbox: DataFrame) -> DataFrame:
    """Return the rows waiting to be published."""
    return outbox.filter(is_pending())


def get_pending_batch(outbox: DataFrame, batch_size: int = 100) -> DataFrame:
    """Return the next batch of pending rows, lowest IDs first."""
    return pending(outbox).orderBy("id").limit(batch_size)


def with_images(outbox: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Add the parsed ``payload``, its ``old_image`` and ``new_image``, and their ``row_key`` and ``version``.

    The payload is the new row for an INSERT and the old row for a DELETE. An UPDATE payload nests both
    under ``before`` and ``after`` or, in the legacy format, contains only the new row.
    """
    images, key_and_version = _image_columns(tuple(specs))
    parsed = with_parsed_json(outbox, "payload", "record_data").withColumns(images)
    return (
        with_pushdown_barrier(parsed, "_identity", key_and_version)
        .select("*", "_identity.*")
        .drop("_identity")
    )


@built_once
def _image_columns(specs: tuple[TableSpec, ...]) -> tuple[dict[str, Column], Column]:
    payload = col("payload")
    operation = col("operation")
    root_object = J.as_object(payload)
    before, after = (
        J.as_object(J.get_field(payload, name)) for name in ("before", "after")
    )
    images = {
        "old_image": when(operation == DELETE, root_object).when(
            (operation == UPDATE) & isnotnull(after), before
        ),
        "new_image": when(operation == INSERT, root_object).when(
            operation == UPDATE, coalesce(after, root_object)
        ),
    }
    image = coalesce("new_image", "old_image")
    return images, struct(
        extract_image_key(image, specs).alias("row_key"),
        payload_version(image).alias("version"),
    )


def payload_version(image: Column, field_name: str = "after") -> Column:
    """Extract the version of an image from ``with_images``. ``field_name`` locates the image in a nested UPDATE."""
    is_nested = (col("operation") == UPDATE) & J.is_object(
        J.get_field(col("payload"), "after")
    )
    return extract_image_version(
        image, "record_data", when(is_nested, f"$.{field_name}").otherwise("$")
    )


def to_outbox_rows(records: DataFrame, last_id: int) -> DataFrame:
    """Convert records to pending outbox rows, offsetting their 1-based ``id`` by ``last_id``.

    ``records`` must contain ``table_name``, ``operation``, ``record_data`` and ``created_at``. A record with
    an unknown operation or null ``record_data`` fails the job, because no consumer could apply it.
    """
    is_valid = col("operation").isin(*OPERATIONS) & isnotnull("record_data")
    validation_error = raise_error(
        "an outbox row needs a known operation and its record_data"
    )
    return records.withColumns(
        {
            "id": when(is_valid, col("id") + last_id).otherwise(validation_error),
            "primary_key_value": lit(None).cast("string"),
            "published": lit(False),
            "published_at": lit(None).cast("timestamp"),
        }
    )


def mark_published(rows: DataFrame, now: datetime) -> DataFrame:
    """Mark ``rows`` as published at ``now``."""
    return rows.withColumns({"published": lit(True), "published_at": lit(now)})


def requeue_rows(outbox: DataFrame, first_id: int, last_id: int) -> DataFrame:
    """Return the non-pending rows in an inclusive ID range, reset to pending. ``published_at`` is preserved."""
    should_requeue = col("id").between(first_id, last_id) & ~col(
        "published"
    ).eqNullSafe(False)
    return outbox.filter(should_requeue).withColumn("published", lit(False))
