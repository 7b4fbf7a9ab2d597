"""Batch jobs that write output: loads, extracts, downloads, merges and the report.

Rerunning a job does not duplicate data. If a dated extract already exists, the job fails instead of
overwriting it.
"""
