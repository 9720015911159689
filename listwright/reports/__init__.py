"""Read-only checks and reports on the daily job's tables."""
