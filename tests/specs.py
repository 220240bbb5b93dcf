"""Helpers for building job specs in tests."""

import json

_JSON_OVERWRITE = {"format": "JSON", "saveMode": "OVERWRITE"}


def job(*flows: dict) -> str:
    """Serialize `flows` as a JSON job spec."""
    return json.dumps({"dataflows": flows})


def flow(*nodes: dict, name: str = "main") -> dict:
    """Build a flow from sources, transformations and sinks, preserving order within each group."""
    return {
        "name": name,
        "sources": [node for node in nodes if "path" in node],
        "transformations": [node for node in nodes if "type" in node],
        "sinks": [node for node in nodes if "input" in node],
    }


def source(name: str, path: str, format: str = "JSON", **options: object) -> dict:
    """Build a source spec with optional read options."""
    return {"name": name, "path": path, "format": format} | (
        {"read": options} if options else {}
    )


def validate(name: str, dataset: str, **rules: str) -> dict:
    """Build a validation step. Each keyword maps a field to its space-separated rule names."""
    entries = [
        {"field": field, "validations": names.split()} for field, names in rules.items()
    ]
    params = {"input": dataset, "validations": entries}
    return {"name": name, "type": "validate_fields", "params": params}


def add_field(name: str, dataset: str, function: str = "current_timestamp") -> dict:
    """Build a step that adds the `dt` column."""
    params = {"input": dataset, "addFields": [{"name": "dt", "function": function}]}
    return {"name": name, "type": "add_fields", "params": params}


def to_folders(dataset: str, *paths: str) -> dict:
    """Build a file sink that overwrites `paths` with JSON output."""
    return {"input": dataset, "name": "f", "paths": paths} | _JSON_OVERWRITE


def to_topics(dataset: str, *topics: str) -> dict:
    """Build a Kafka sink that publishes to `topics`."""
    return {"input": dataset, "name": "t", "format": "KAFKA", "topics": topics}
