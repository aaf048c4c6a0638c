"""Shared fixtures: the Spark session, snapshots, landing zone and warehouses."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farehouse import MonthlyFiles, Warehouse
from farehouse.plans.setup import create_warehouse
from farehouse.session import build_session
from tests.awkward import write_edge_case_snapshot, write_empty_snapshot

pytest.register_assert_rewrite("tests.comparing")

# A time zone with DST exposes accidental conversions from wall-clock times to instants.
TIME_ZONE = "America/New_York"

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "farehouse tests",
        {
            # Retry a failed task once, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample snapshots `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(
    test_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return snapshot directories by name: a realistic sample, edge cases and empty tables."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_snapshot(edge_case_dir)
    write_empty_snapshot(empty_dir)
    return {
        "sample": str(test_data / "sf0.001"),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> MonthlyFiles:
    return MonthlyFiles(spark, str(tmp_path / "landing"))


@pytest.fixture
def open_warehouse(spark: SparkSession, tmp_path: Path):
    """Return a factory that opens the test warehouse under new namespaces, simulating a restart."""

    def _open_warehouse(name: str = "warehouse", **options) -> Warehouse:
        prefix = f"test_{uuid.uuid4().hex[:12]}_"
        return Warehouse(spark, str(tmp_path / name), prefix=prefix, **options)

    return _open_warehouse


@pytest.fixture
def warehouse(open_warehouse) -> Warehouse:
    """Return an empty warehouse."""
    return open_warehouse()


@pytest.fixture
def seeded(warehouse: Warehouse) -> Warehouse:
    """A new warehouse with the standard labels."""
    create_warehouse(warehouse)
    return warehouse
