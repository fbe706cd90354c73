"""Batch jobs that read and write stored data. All jobs are safe to rerun."""
