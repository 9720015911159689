"""Readers and writers for warehouse tables, workbooks, CSV files and job-managed tables."""
