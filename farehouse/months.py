"""Calendar month utilities. Trips are delivered, loaded and reloaded in monthly batches."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

# The publisher delivers each month as yellow_tripdata_YYYY-MM.parquet.
FILE_NAME_PREFIX = "yellow_tripdata_"
FILE_NAME_SUFFIX = ".parquet"
FILE_NAME_PATTERN = r"yellow_tripdata_((?!0000)[0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet"
FILE_NAME_GLOB = "yellow_tripdata_[0-9][0-9][0-9][0-9]-{0[1-9],1[0-2]}.parquet"


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, with its derived ID, file name and partition name."""

    year: int
    number: int

    def __post_init__(self) -> None:
        if not 1 <= self.number <= 12:
            raise ValueError(f"there is no month {self.number}")

    @classmethod
    def of(cls, value: MonthLike) -> Month:
        """Convert a date, datetime, `YYYY-MM` string or ISO date/datetime string to a Month."""
        if isinstance(value, Month):
            return value
        if isinstance(value, str):
            iso_string = (
                f"{value}-01" if re.fullmatch(r"[0-9]{4}-[0-9]{2}", value) else value
            )
            value = datetime.fromisoformat(iso_string)
        return cls(value.year, value.month)

    @classmethod
    def from_id(cls, month_id: int) -> Month:
        """Create a Month from a YYYYMM integer."""
        return cls(*divmod(month_id, 100))

    @classmethod
    def from_file_name(cls, name: str) -> Month | None:
        """Parse the month from a source file name, or return None if it is not an exact match."""
        match = re.fullmatch(FILE_NAME_PATTERN, name)
        return cls.of(match.group(1)) if match else None

    @property
    def start(self) -> date:
        return date(self.year, self.number, 1)

    @property
    def id(self) -> int:
        return self.year * 100 + self.number

    @property
    def file_name(self) -> str:
        return f"{FILE_NAME_PREFIX}{self}{FILE_NAME_SUFFIX}"

    @property
    def partition_name(self) -> str:
        return f"p{self.year:04d}_{self.number:02d}"

    def plus(self, months: int) -> Month:
        """Return this month offset by `months`, which may be negative."""
        year, index = divmod(self.year * 12 + self.number - 1 + months, 12)
        return Month(year, index + 1)

    def through(self, end: Month) -> list[Month]:
        """Return the months from this one to `end` inclusive; empty if `end` is earlier."""
        span = (end.year - self.year) * 12 + end.number - self.number
        return [self.plus(offset) for offset in range(span + 1)]

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.number:02d}"


MonthLike = Month | date | str
Months = MonthLike | Iterable[MonthLike]


def normalize_months(months: Months) -> list[Month]:
    """Convert one or more months to a deduplicated list, oldest first."""
    values = [months] if isinstance(months, MonthLike) else months
    return sorted({Month.of(value) for value in values})
