"""Incremental batch jobs that update stored results with corrections and late-arriving data."""
