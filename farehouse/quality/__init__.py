"""Data quality checks on delivered and loaded data. Issues are returned as rows, never raised."""
