"""Spark session setup, and a shared directory where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rowferry.sources.filesystem import FileSystem

Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
_MAX_PARALLEL_ACTIONS = 8

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the default, this type supports predicate pushdown on timestamp columns.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Services checkpoint in every micro-batch; let Spark delete the files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A consumer batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With many tables, whole-stage codegen exceeds the JIT method size limit; above this size Spark splits the stage.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Row images are read back in full, so shredding them into one column per field would only add overhead.
_NO_VARIANT_SHREDDING = {"spark.sql.variant.inferShreddingSchema": "false"}

_scoped_temp_dir: ContextVar[str | None] = ContextVar("disposable_folder", default=None)


def session_builder(app_name: str = "rowferry") -> SparkSession.Builder:
    """Return a session builder with the library's recommended settings. Results do not depend on them."""
    return SparkSession.builder.appName(app_name).config(map=_DEFAULTS)


def _get_shared_dir(spark: SparkSession) -> str:
    """Resolve the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="rowferry-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory."""
    _get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back. Slightly slower to write than ``checkpoint``.

    Column pruning makes this worthwhile when several passes read only a few columns of a wide DataFrame. Iterative
    algorithms also need it: a checkpoint keeps the plan's size estimate, which a self-join squares in every iteration.
    """
    spark = df.sparkSession
    temp_dir = _scoped_temp_dir.get()
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_scratch_path(spark, "staged")
    )
    df.write.options(**_NO_VARIANT_SHREDDING).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def disposable_staging(spark: SparkSession) -> Iterator[None]:
    """Write data staged within this context to a temporary directory that is deleted on exit."""
    temp_dir = new_scratch_path(spark, "disposable")
    token = _scoped_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _scoped_temp_dir.reset(token)
        FileSystem(spark, temp_dir).remove(temp_dir)


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        # Each thread inherits its own copy of the caller's job group so that cancellation propagates to it.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
