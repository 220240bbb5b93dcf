"""Batch jobs on the person feed. Each subpackage has DataFrame functions and built-in `queries`."""
