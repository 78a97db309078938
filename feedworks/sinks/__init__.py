"""Warehouse sinks: create, truncate, append, full refresh and partition merge."""
