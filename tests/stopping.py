"""Fault injection helpers that simulate a job or task crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(owner: object, method: str, *, after_calls: int = 0) -> Iterator[None]:
    """Patch `method` to fail after `after_calls` calls and assert that the block raises that failure."""
    original_method = getattr(owner, method)
    allowed_calls = iter(range(after_calls))

    def call_or_fail(*args, **kwargs):
        if next(allowed_calls, None) is None:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original_method(*args, **kwargs)

    with patch.object(owner, method, call_or_fail), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def fail_each_task_once(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its batches."""

    def yield_then_fail_once(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)
