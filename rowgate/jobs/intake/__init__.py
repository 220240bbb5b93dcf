"""Ingesting raw files and running flows over them."""
