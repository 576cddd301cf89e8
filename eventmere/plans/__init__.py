"""Batch jobs and reports, grouped by business domain."""
