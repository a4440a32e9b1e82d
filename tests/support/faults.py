"""Fault injection for simulating job failures at commit time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from rowferry.sources.store import Store


@contextmanager
def stopping_at_commit(
    store: Store, moment: str = "before", spared: int = 0
) -> Iterator[None]:
    """Inject a failure ``before`` or ``after`` a commit to ``store`` and assert that the block raises it.

    The first ``spared`` commits proceed normally.
    """
    original_rename = store.files.rename_if_free
    allowed_commits = iter(range(spared))

    def rename_or_fail(source: str, target: str) -> bool:
        if next(allowed_commits, None) is not None:
            return original_rename(source, target)
        if moment == "after":
            original_rename(source, target)
        raise OSError("stopped for the test")

    with mock.patch.object(store.files, "rename_if_free", rename_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
