"""Batch jobs that write tables, reports and quarantined records. Every job is safe to rerun."""
