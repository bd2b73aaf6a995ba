"""Incremental monitors over result files as they arrive."""
