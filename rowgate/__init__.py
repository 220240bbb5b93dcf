"""Validate records and route them to topics and folders at scale with PySpark."""

from rowgate.errors import FieldError, OverlappingPaths, SpecError, UnreadableSource
from rowgate.functions.rules import Rule, not_empty, not_null
from rowgate.operators.enrichment import AddedField, add_fields, stamp
from rowgate.operators.validation import accepted, annotate, rejected, split
from rowgate.session import build_session
from rowgate.sources.brokers import FolderBroker, KafkaBroker, publish_rows
from rowgate.sources.json_folders import ReadOptions, read_json_lines, write_json_lines
from rowgate.sources.line_folders import copy_lines

__all__ = [
    "AddedField",
    "FieldError",
    "FolderBroker",
    "KafkaBroker",
    "OverlappingPaths",
    "ReadOptions",
    "Rule",
    "SpecError",
    "UnreadableSource",
    "accepted",
    "add_fields",
    "annotate",
    "build_session",
    "copy_lines",
    "not_empty",
    "not_null",
    "publish_rows",
    "read_json_lines",
    "rejected",
    "split",
    "stamp",
    "write_json_lines",
]
