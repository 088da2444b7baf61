"""Fault injection helpers that simulate a node failure at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from daytally.sources.store import Store
from daytally.sources.tables import Table


def crash_before_write(table: Table, nth_write: int = 1):
    """Inject a failure just before the nth write to `table` and assert that the enclosed job raises it."""
    return _stopping(table, nth_write, write_first=False)


def crash_after_write(table: Table, nth_write: int = 1):
    """Inject a failure just after the nth write to `table` and assert that the enclosed job raises it."""
    return _stopping(table, nth_write, write_first=True)


@contextmanager
def _stopping(table: Table, nth_write: int, write_first: bool) -> Iterator[None]:
    original_write = Store._write
    write_counter = count(1)

    def write_or_fail(store, target, *args, **kwargs):
        if target.name != table.name or next(write_counter) != nth_write:
            return original_write(store, target, *args, **kwargs)
        if write_first:
            original_write(store, target, *args, **kwargs)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "_write", write_or_fail)
        yield
