"""Sources and sinks for trip data: monthly files, warehouse tables and databases."""
