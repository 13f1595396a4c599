"""Batch jobs that run operators and publish the results. All are safe to rerun."""
