"""Audits of raw feeds: their lines, files and schemas."""
