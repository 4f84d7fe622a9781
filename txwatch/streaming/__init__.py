"""Structured Streaming jobs. Each can run continuously or process the available data and stop."""
