"""Local Spark session helpers for tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from rowferry.operators.joins import BROADCAST_KEY_BYTES_CONF
from rowferry.operators.skew import HOT_KEY_ROWS_CONF
from rowferry.session import CHECKPOINT_DIR, session_builder

# Force small test data through the code paths used for hot keys and large tables on a cluster.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_CONF: "3",
    BROADCAST_KEY_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def local_session(base_dir: Path) -> SparkSession:
    """Return a local session with its warehouse and checkpoint directories under ``base_dir``."""
    spark = (
        session_builder("rowferry-tests")
        .master("local[*]")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xmn2g -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config(CHECKPOINT_DIR, str(base_dir / "shared"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
