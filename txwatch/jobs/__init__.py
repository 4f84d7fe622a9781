"""Batch jobs that write lake tables. A failed write leaves its table unchanged."""
