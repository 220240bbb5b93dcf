"""Data quality reports on the records received from senders."""
