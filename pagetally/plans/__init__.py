"""Batch jobs that write output: ingestion, reports, exports and store maintenance."""
