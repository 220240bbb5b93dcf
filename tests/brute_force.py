"""Brute-force reference implementations of the library's logic, in plain Python."""

import json


def parse_records(line: str) -> list[dict] | None:
    """Return the records in a JSON line, or None if it is malformed."""
    if not line.strip(" \t"):
        return []
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    records = value if isinstance(value, list) else [value]
    return records if all(isinstance(record, dict) for record in records) else None


def parse_all_records(lines: list[str]) -> list[dict]:
    """Return the records in all lines, with one empty record for each malformed line."""
    parsed = (parse_records(line) for line in lines)
    return [
        record
        for records in parsed
        for record in ([{}] if records is None else records)
    ]


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (source_char != target_char),
                )
            )
    return costs[-1]
