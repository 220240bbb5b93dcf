"""Storing, sampling, repairing and tracking rejected records."""
