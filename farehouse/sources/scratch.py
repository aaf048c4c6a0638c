"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from contextlib import ExitStack
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import ConfigurationError
from farehouse.session import session_settings
from farehouse.sources.filesystem import FileSystem
from farehouse.sources.parquet import get_writer_options

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A step's shuffle files are no longer needed once its result has been written.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="farehouse-")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    fs = FileSystem(spark, checkpoint_dir)
    return fs.folder_until_exit(fs.qualify(checkpoint_dir), f"farehouse-{label}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, "step"))


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.options(**get_writer_options()).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


class ScratchSpace(ExitStack):
    """Context manager that stores a job's intermediate results and deletes them on exit.

    The job's output must not depend on them: pass it through `materialize` inside the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self._parent = get_checkpoint_dir(spark)
        self._files = FileSystem(spark, self._parent)
        self._held: dict[DataFrame, ExitStack] = {}

    def keep(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `rows`, then delete `replacing`, typically the previous iteration's result."""
        cleanup_stack = self.enter_context(ExitStack())
        folder = cleanup_stack.enter_context(self._files.temporary_folder(self._parent))
        with session_settings(rows.sparkSession, _FREE_SHUFFLE_FILES):
            materialized_df = _write_and_read(rows, self._files.qualify(folder))
        self._held[materialized_df] = cleanup_stack
        if replacing in self._held:
            self._held.pop(replacing).close()
        return materialized_df
