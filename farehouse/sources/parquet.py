"""Parquet write options shared by the warehouse's DataFrame writers and tables."""

from __future__ import annotations

# Row groups cannot be split across tasks. At Parquet's default size, a month of a few million
# trips fits in one row group, which would limit downstream reads to a single core.
ROWS_PER_GROUP = 250_000


def get_writer_options(codec: str = "snappy") -> dict[str, str]:
    return {"compression": codec, "parquet.block.row.count.limit": str(ROWS_PER_GROUP)}


def build_table_clauses(location: str, codec: str = "snappy") -> str:
    """Build the `CREATE TABLE` clauses for an external table with dynamic partition overwrite.

    The overwrite mode is set on the table so that it overrides the writing session's setting.
    """
    options = {**get_writer_options(codec), "partitionOverwriteMode": "dynamic"}
    options_sql = ", ".join(
        f"{quote_sql_string(key)} {quote_sql_string(value)}"
        for key, value in options.items()
    )
    return (
        f"USING parquet OPTIONS ({options_sql}) LOCATION {quote_sql_string(location)}"
    )


def quote_sql_string(value: object) -> str:
    """Return the value as an escaped SQL string literal."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
