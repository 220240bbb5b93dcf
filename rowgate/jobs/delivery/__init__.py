"""Publish accepted records and audit their delivery to topics."""
