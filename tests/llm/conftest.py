"""Fixtures that expose the sample tables to Spark and DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def sample(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture
def duck(sample: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        yield connection
