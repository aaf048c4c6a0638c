"""Validate raw monthly files and publish their valid trips as Snappy-compressed Parquet."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from farehouse.errors import ConfigurationError, NoValidTripsError, UnreadableFileError
from farehouse.months import Month, MonthLike, Months, normalize_months
from farehouse.operators.conform import with_ntz_timestamps
from farehouse.operators.validation import count_valid, filter_valid_trips
from farehouse.sources.monthly_files import MonthlyFiles

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileValidationResult:
    """The validation result for one monthly file."""

    month: Month
    total_rows: int = 0
    valid_rows: int = 0
    readable: bool = True

    @property
    def passed(self) -> bool:
        """Whether the file is readable and either is empty or has at least one valid row."""
        return self.readable and (self.valid_rows > 0 or self.total_rows == 0)

    def is_usable(self, allow_empty: bool) -> bool:
        """Return whether the file passed and may be loaded. Empty files require `allow_empty`."""
        return self.passed if allow_empty else self.valid_rows > 0

    def __str__(self) -> str:
        if not self.readable:
            return f"{self.month.file_name} cannot be read"
        return f"{self.month.file_name}: {self.valid_rows} of {self.total_rows} rows are valid"


def validate_files(raw_df: DataFrame, months: Months) -> list[FileValidationResult]:
    """Count total and valid rows per `file_month` in one pass, then log and return the results."""
    counts = {
        Month.of(month): row_counts
        for month, *row_counts in count_valid(raw_df, "file_month").collect()
    }
    return [
        _log_validation_result(FileValidationResult(month, *counts.get(month, ())))
        for month in normalize_months(months)
    ]


def validate_months(files: MonthlyFiles, months: Months) -> list[FileValidationResult]:
    """Validate each month's file, regardless of schema. An unreadable file does not fail others."""
    results = (
        result
        for _, scan_results in _iter_validated_scans(files, months)
        for result in scan_results
    )
    return sorted(results, key=lambda result: result.month)


def publish_month(
    source: MonthlyFiles,
    target: MonthlyFiles,
    month: MonthLike,
    *,
    allow_empty: bool = True,
    plain_file: bool = False,
) -> FileValidationResult:
    """Publish one month. A rejected file raises `NoValidTripsError`, and nothing is written."""
    (result,) = publish_months(
        source, target, month, allow_empty=allow_empty, plain_file=plain_file
    )
    if not result.is_usable(allow_empty):
        raise NoValidTripsError(result)
    return result


def publish_months(
    source: MonthlyFiles,
    target: MonthlyFiles,
    months: Months | None = None,
    *,
    allow_empty: bool = True,
    plain_file: bool = False,
) -> list[FileValidationResult]:
    """Publish valid trips for the given months (all by default), overwriting previous versions.

    Each file is read with its own schema, and files that share a schema are counted and written
    together. Pickup and dropoff are cast to timestamps; all other columns pass through unchanged.
    A rejected or unreadable file leaves its published data intact and does not block other files.
    Each month is written as a directory of part files or, with `plain_file`, as a single file
    written by one task.
    """
    if source.root == target.root:
        raise ConfigurationError(
            f"publishing to {target.root} would overwrite the raw files"
        )
    write = target.write_plain_files if plain_file else target.write
    results = []
    for df, scan_results in _iter_validated_scans(
        source, source.months() if months is None else months
    ):
        if usable_months := [
            result.month for result in scan_results if result.is_usable(allow_empty)
        ]:
            write(filter_valid_trips(df), usable_months)
        results += scan_results
    return sorted(results, key=lambda result: result.month)


def _iter_validated_scans(
    files: MonthlyFiles, months: Months
) -> Iterator[tuple[DataFrame | None, list[FileValidationResult]]]:
    """Yield a DataFrame and its validation results for each group of files that share a schema.

    If a read fails, the months are bisected recursively to isolate the unreadable files.
    """
    months = normalize_months(months)
    try:
        scans = [
            (with_ntz_timestamps(scan.rows), scan.months)
            for scan in files.read_by_layout(months)
        ]
        validated_scans = [
            (df, validate_files(df, scan_months)) for df, scan_months in scans
        ]
    except (UnreadableFileError, Py4JJavaError, PySparkException) as error:
        if not isinstance(error, UnreadableFileError) and "FAILED_READ_FILE" not in str(
            error
        ):
            raise
        if len(months) == 1:
            validated_scans = [
                (
                    None,
                    [
                        _log_validation_result(
                            FileValidationResult(months[0], readable=False)
                        )
                    ],
                )
            ]
        else:
            validated_scans = [
                *_iter_validated_scans(files, months[::2]),
                *_iter_validated_scans(files, months[1::2]),
            ]
    yield from validated_scans


def _log_validation_result(result: FileValidationResult) -> FileValidationResult:
    log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    return result
