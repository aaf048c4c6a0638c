"""Helpers for creating, configuring and working with a Spark session."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farehouse.schema import Columns, to_ddl

WRITE_SETTINGS: Mapping[str, str] = {
    # Required with the setting below to preserve the order of pre-sorted rows.
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    # A load task writes only a few month partitions, so keep a file open for each to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS: Mapping[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **WRITE_SETTINGS,
    # Trip data compresses well, so even a few megabytes are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
}

# Capturing a call site for every expression slows down building wide plans. Must be set at startup.
_DISABLE_DEBUGGING_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

_writes_lock = Lock()
_active_write_sessions: list[SparkSession] = []
_write_settings_stack = ExitStack()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings`, using recommended defaults for unset keys.

    The master and storage configuration come from the launcher.
    """
    options = {**_DISABLE_DEBUGGING_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the SQL settings that are not already set on the session."""
    existing_settings = spark.conf.getAll
    for key, value in settings.items():
        if key not in existing_settings:
            spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, previous_value in previous_settings.items():
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


@contextmanager
def writing_without_sort(
    spark: SparkSession, *, always: bool = False
) -> Iterator[None]:
    """Enable concurrent output writers so partitioned writes in this block skip the sort.

    Each task buffers one row group per open file instead of sorting all its rows. If the session
    explicitly sets a different value for either write setting, nothing is changed unless `always`
    is true. The settings are shared across threads and restored when the last active write ends.
    """
    try:
        with _writes_lock:
            _active_write_sessions.append(spark)
            configured = {
                key: spark.conf.get(key, desired)
                for key, desired in WRITE_SETTINGS.items()
            }
            if always or all(
                configured[key].lower() == desired
                for key, desired in WRITE_SETTINGS.items()
            ):
                # Restored in reverse order, so the second setting never applies without the first.
                for key, value in WRITE_SETTINGS.items():
                    if spark.conf.get(key) != value:
                        _write_settings_stack.enter_context(
                            session_settings(spark, {key: value})
                        )
        yield
    finally:
        with _writes_lock:
            _active_write_sessions.remove(spark)
            if not _active_write_sessions:
                _write_settings_stack.close()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per month) whose size is known to the optimizer."""
    table = pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows])
    if table.num_rows == 0:
        return create_empty_df(spark, columns)
    return spark.createDataFrame(table, to_ddl(columns))


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
