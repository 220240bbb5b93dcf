"""Streaming jobs whose results are independent of micro-batch size and restarts."""
