from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farehouse.months import Month, normalize_months
from tests.builders import DEC, FEB, JAN

months = st.builds(Month, st.integers(200, 9000), st.integers(1, 12))


@pytest.mark.parametrize(
    "value",
    [
        "2026-01",
        "2026-01-31",
        "2026-01-31T23:59:59",
        date(2026, 1, 17),
        datetime(2026, 1, 1),
        JAN,
    ],
)
def test_month_of_returns_containing_month(value):
    assert Month.of(value) == Month(2026, 1)


@pytest.mark.parametrize("text", ["2026-13", "2026-1", "January", "", "2026-01'; --"])
def test_month_of_rejects_invalid_strings(text):
    with pytest.raises(ValueError):
        Month.of(text)


def test_month_name_and_key_formats():
    assert (str(FEB), FEB.id, FEB.start) == ("2026-02", 202602, date(2026, 2, 1))
    assert (FEB.file_name, FEB.partition_name) == (
        "yellow_tripdata_2026-02.parquet",
        "p2026_02",
    )


@pytest.mark.parametrize(
    "name",
    [
        "Yellow_tripdata_2026-01.parquet",
        "yellow_tripdata_2026-00.parquet",
        "yellow_tripdata_2026-13.parquet",
        "yellow_tripdata_2026-01.parquet.part",
        "yellow_tripdata_2026-01.parquet\n",
        "archive/yellow_tripdata_2026-01.parquet",
        "green_tripdata_2026-01.parquet",
    ],
)
def test_from_file_name_requires_exact_match(name):
    assert Month.from_file_name(name) is None


@given(months)
def test_file_name_and_id_round_trip(month):
    assert Month.from_file_name(month.file_name) == Month.from_id(month.id) == month


@given(months, st.integers(-1000, 1000))
def test_month_range_is_inclusive_and_sorted(month, offset):
    month_range = month.through(month.plus(offset))
    assert month.plus(offset).plus(-offset) == month
    assert len(month_range) == max(offset + 1, 0)
    assert month_range == sorted(set(month_range))


def test_normalize_months_returns_sorted_deduplicated_list():
    assert normalize_months("2026-01") == [JAN]
    assert normalize_months(iter([FEB, "2025-12-31", date(2026, 2, 9)])) == [DEC, FEB]
    assert normalize_months([]) == []
