"""Data sources and sinks: input tables, lake tables, topics and the warehouse."""
