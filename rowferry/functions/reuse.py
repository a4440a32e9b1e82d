"""Memoization for column expression builders."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a pure column expression builder for the lifetime of the SparkContext.

    Every column operation is a JVM call, and a streaming service repeats thousands of the same calls in
    each micro-batch. Columns are immutable and not bound to a DataFrame, so they are safe to share.
    """
    cached_build = lru_cache(maxsize=1024)(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
