"""Batch jobs that read a source, apply operators and publish tables. All jobs are safe to rerun."""
