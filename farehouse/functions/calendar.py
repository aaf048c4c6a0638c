"""Column expressions for dates, months, and the names and keys derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    substring,
    to_date,
    trunc,
    year,
)

from farehouse.months import FILE_NAME_PATTERN, FILE_NAME_PREFIX, FILE_NAME_SUFFIX


def day_of(time_col: Column | str) -> Column:
    """Return the date of a timezone-naive timestamp."""
    return to_date(time_col)


def month_start(time_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(time_col), "month")


def next_month(time_col: Column | str) -> Column:
    """Return the first day of the next month, which is a partition's exclusive upper bound."""
    return add_months(month_start(time_col), 1)


def month_id(time_col: Column | str) -> Column:
    """Return the month as a YYYYMM integer."""
    return year(time_col) * 100 + F.month(time_col)


def month_index(time_col: Column | str) -> Column:
    """Return an index that increases by one each month, including across year boundaries."""
    return year(time_col) * 12 + F.month(time_col)


def month_text(time_col: Column | str) -> Column:
    """Format the month as `YYYY-MM`."""
    return substring(to_date(time_col).cast("string"), 1, len("YYYY-MM"))


def file_name(time_col: Column | str) -> Column:
    """Return the month's file name."""
    return concat(lit(FILE_NAME_PREFIX), month_text(time_col), lit(FILE_NAME_SUFFIX))


def partition_name(time_col: Column | str) -> Column:
    """Return the month's fact partition name, `pYYYY_MM`."""
    return format_string("p%04d_%02d", year(time_col), F.month(time_col))


def month_from_file_name(name_col: Column | str) -> Column:
    """Parse the month's start date from a file name; null unless it fully matches the pattern."""
    return regexp_extract(name_col, rf"\A{FILE_NAME_PATTERN}\z", 1).try_cast("date")


def input_file_month(folder_uri: str) -> Column:
    """Extract the month from the name of each row's source file under `folder_uri`.

    Uses a fixed offset into the path, since pattern matching would double the cost of a scan.
    """
    start = len(f"{folder_uri}/{FILE_NAME_PREFIX}".encode()) + 1
    month = substring(col("_metadata.file_path").cast("binary"), start, len("YYYY-MM"))
    return month.cast("string").cast("date")
