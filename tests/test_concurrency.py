"""Tests for execution order and failure handling in pipelined and concurrent jobs."""

from __future__ import annotations

from threading import Event

import pytest

from farehouse.concurrency import run_pipelined, run_concurrently

TIMEOUT_SECONDS = 30


def test_step_processes_next_item_while_downstream_step_is_busy(spark):
    all_started, finished = Event(), []

    def first_step(item: int) -> None:
        if item == 2:
            raise LookupError(item)
        if item == 4:
            all_started.set()

    def second_step(item: int) -> None:
        assert all_started.wait(TIMEOUT_SECONDS)
        finished.append(item)

    errors = run_pipelined(spark, [1, 2, 3, 4], [first_step, second_step])
    assert finished == [1, 3, 4]
    assert {item: type(error) for item, error in errors.items() if error} == {
        2: LookupError
    }


def test_all_jobs_finish_before_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append("second")], limit=1
        )
    assert finished == ["second"]
