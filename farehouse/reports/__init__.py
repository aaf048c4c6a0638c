"""Reports on loaded trips. Each aggregates first, then ranks or compares only the aggregates."""
