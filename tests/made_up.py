"""Builders for test input. All names, addresses and corrupted lines here are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LINE_SCHEMA = {
    "file_id": _ID,
    "line_no": _ID,
    "sender": _TEXT,
    "landed_at": _TIME,
    "line": _TEXT,
}
SCHEMAS = {
    "person_lines": _LINE_SCHEMA,
    "office_lines": _LINE_SCHEMA,
    "file_manifests": {
        "file_id": _ID,
        "sender": _TEXT,
        "announced_at": _TIME,
        "declared_lines": _ID,
    },
    "person_events": {
        "event_id": _ID,
        "sender": _TEXT,
        "received_at": _TIME,
        "event_time": _TIME,
        "op": _TEXT,
        "retry_of": _ID,
        "person_id": _ID,
        "name": _TEXT,
        "age": pa.int32(),
        "office": _TEXT,
        "email": _TEXT,
        "address": pa.struct({"city": _TEXT, "zip": _TEXT}),
        "tags": pa.list_(_TEXT),
        "fte": pa.float64(),
        "active": pa.bool_(),
        "hired_on": pa.date32(),
        "badge": pa.binary(),
        "manager_id": _ID,
    },
    "topic_messages": {
        "topic": _TEXT,
        "partition_no": _ID,
        "offset_no": _ID,
        "appended_at": _TIME,
        "value": _TEXT,
    },
    "corrections": {
        "correction_id": _ID,
        "event_id": _ID,
        "submitted_at": _TIME,
        "age": pa.int32(),
        "office": _TEXT,
    },
    "offices": {
        "office": _TEXT,
        "parent_office": _TEXT,
        "city": _TEXT,
        "closed_on": pa.date32(),
    },
    "field_rules": {
        "rule_set": _TEXT,
        "entry_no": _ID,
        "field": _TEXT,
        "validations": pa.list_(_TEXT),
    },
    "flow_specs": {"spec_id": _ID, "spec_name": _TEXT, "spec": _TEXT},
}
START = datetime(2025, 3, 1)

# Synthetic lines that are deliberately malformed or unusual.
EDGE_CASE_LINES = [
    "",
    " \t ",
    "\N{NO-BREAK SPACE}",
    "{}",
    "[]",
    " [ ] ",
    "[{}]",
    "null",
    "42",
    "1,2",
    "true",
    '"text"',
    '"a" "b"',
    "[1,2]",
    "[null]",
    "[[]]",
    '[""]',
    "{",
    "]",
    "NaN",
    '{"age":1} trailing',
    '{"age":1}{"age":2}',
    '{"age":1},{"age":2}',
    '{"age":1}]',
    '{"tail_of_a_longer_line":1}]}',
    '["{}"]',
    '"age":1}',
    '{"age":1,"office":"A","address":{"city":"Aldea","zip"',
    '{"address":"{\\"city\\":\\"encoded twice\\"}","tags":"[1]"}',
    '{"age":1}],[{"age":2}',
    '{"age":1}]],"x":[[{"age":2}',
    '[{"age":1}],[{"age":2}]',
    '[{"age":1}] x',
    '[{"age":1},null]',
    '[{"age":1},3]',
    '[{"age":1},]',
    '{"age":1,}',
    "{'age':1}",
    "{age:1}",
    '{"age":01}',
    '{"age":NaN}',
    '{"age":1,"office":"A","name":oops}',
    '{"age":1,"office":"","name":"cut off',
    '{"name":"\\q,"age":1}',
    '{"note":"raw\ttab","age":1}',
    '{"only_in_a_broken_line":1} x',
    ' \t{ "age" : 7 , "office" : "" } ',
    '{"Age":3,"OFFICE":"","Name":"capitals"}',
    '{"a.b":1,"":2,"back`tick":3,"OBJECT<":{},"age":4}',
    '{"\\u0061ge":5,"office":"\\u0020"}',
    '[{"age":"x"},{"age":5},{"age":[1]},{"age":2147483648},{"age":-2147483648},{"office":""}]',
]


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the table `name` as an Arrow table. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def frame(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build the table `name` as a DataFrame."""
    return spark.createDataFrame(table(name, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_file(path: Path, *lines: str) -> None:
    """Write `lines` to a new text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_sorted_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all part files under `folder`."""
    parts = (part.read_text(encoding="utf-8") for part in Path(folder).rglob("part-*"))
    return sorted(line for text in parts for line in text.split("\n")[:-1])


def make_event(event_id: int, minutes: float = 0, **overrides: object) -> dict:
    """Build an event from defaults that pass the intake rules, then apply `overrides`."""
    received_at = START + timedelta(minutes=minutes)
    defaults = {"sender": "hr", "received_at": received_at, "age": 30, "office": "A"}
    return {"event_id": event_id} | defaults | overrides


def make_file_rows(
    file_id: int, lines: Iterable[str], landed_at: datetime = START, sender: str = "hr"
) -> list[dict]:
    """Build one row for each line of a raw file."""
    metadata = {"file_id": file_id, "sender": sender, "landed_at": landed_at}
    return [
        metadata | {"line_no": n, "line": line} for n, line in enumerate(lines, start=1)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables from small pools of edge-case values, so collisions are frequent."""
    rng = random.Random(seed)
    events = _events(rng)
    person_lines = _generate_file_rows(rng, _PERSON_VALUES)
    base_manifest = {"sender": "hr", "announced_at": START}
    return {
        "person_lines": person_lines,
        "office_lines": _generate_file_rows(rng, _OFFICE_VALUES),
        "file_manifests": [
            base_manifest
            | {"file_id": n, "declared_lines": rng.choice([None, 0, 4, 8])}
            for n in range(5, 70)
        ],
        "person_events": events,
        "topic_messages": _generate_messages(rng),
        "corrections": _generate_corrections(rng, events),
        "offices": [
            {
                "office": code,
                "parent_office": parent,
                "city": rng.choice(_CITIES),
                "closed_on": end,
            }
            for code, parent, end in _DIRECTORY
        ],
        "field_rules": [
            {
                "rule_set": name,
                "entry_no": 100 - index,
                "field": field,
                "validations": rules,
            }
            for index, (name, field, rules) in enumerate(_RULE_ENTRIES)
        ],
    }


_FIRST_ID = 2**40
_DISTANT_PAST = datetime(1900, 1, 1)
_ADDRESSES = [{"city": "Aldea", "zip": 123}, {"City": "Aldea", "Zip": 1}]
_SENDERS = ["hub", "hub", "hr", "HR", ""]
_CITIES = ["Aldea", "aldea", "Ærø", "", None]
_NAMES = [
    "Ana",
    "ana",
    "",
    " ",
    "\t\N{NO-BREAK SPACE}",
    None,
    'O"Neil\\',
    "\x01\x1f\n\x7f",
    "名😀",
]
_RARER_OFFICES = [
    "top-1",
    "TOP-2",
    "TOP1",
    "OTP-2x",
    "L-1",
    "L-2",
    "SELF",
    "X",
    "",
    "",
    " ",
    None,
]
_OFFICES = ["TOP-1"] * 4 + _RARER_OFFICES
_DIRECTORY = [
    ("TOP-1", None, None),
    ("TOP-2", "TOP-1", date(2025, 3, 10)),
    ("top-1", "TOP-2", date(2025, 3, 15)),
    ("L-1", "L-2", None),
    ("L-2", "L-3", None),
    ("L-3", "L-1", None),
    ("X", "L-1", date(2025, 1, 1)),
    ("SELF", "SELF", None),
    ("UNUSED-9", "UNKNOWN", None),
]
_RULE_ENTRIES = [
    ("nested", "Address.City", ["notNull", "notEmpty", "notNull"]),
    ("nested", "address", ["notNull"]),
    ("nested", "badge", ["notEmpty", None]),
    ("twice", "name", ["notNull"]),
    ("twice", "NAME", ["notNull"]),
    ("twice", "age", ["notEmpty", "notNull"]),
    ("twice", "fax", ["isPhone"]),
    ("idle", "age", ["NotNull"]),
    ("unfit", "tags", ["notEmpty"]),
    ("unfit", "age", ["notNull"]),
    ("unknown", "name.first", ["notNull"]),
    ("nameless", "", ["notNull"]),
]
_PERSON_VALUES = {
    "name": [*_NAMES, 12, True, {"last": "Roe", "first": "Al"}, "long " * 20_000],
    "age": [30] * 12 + [0, -1, None, "", "35", True, 30.0, 1.5, 2**31, 10**25, [1], {}],
    "office": ["TOP-1"] * 12 + ["", " ", None, 0, False, []],
    "email": ["a@mail.example", "", None],
    "address": [*_ADDRESSES, {}, "", "Main St", [], None],
    "tags": [[], ["a", None, ""], [1, {"k": "v"}], "a,b", {}, None],
    "ts": ["2025-03-01T00:00:00Z"],
}
_OFFICE_VALUES = {
    "office": ["TOP-1", "TOP-2", "", None, 7],
    "day": ["2025-03-01", 20250301],
    "desks": [10, 20, 2**63 - 1, 2**63, 2.5, "12", "", None, True],
    "geo": [
        {"lat": 1.5},
        {"lat": 2},
        {"lat": "3.5"},
        {"lat": None},
        {"lat": 1e-7},
        "",
        None,
    ],
    "occupancy": [1, 1.0, ""],
    "meter": [1, 10**30],
    "huge": [1, 10**40],
    "open": [True, False, ""],
    "contact": ["desk", {"desk": "x"}],
    "deep": [{"a": {"b": {"c": 1}}}, {"a": {"b": {"d": [{"e": 1}]}}}],
    "remark": [None, ""],
}


def _random_boundary_time(rng: random.Random) -> datetime:
    """Return a random timestamp at or next to a job's time boundary, or in a DST gap."""
    day = rng.choice([1, 2, 8, 9, 9, 10, 15, 17, 20, 22, 22, 28, 29])
    minutes = rng.choice([0, 0, 30, 60, 120, 150, 180, 540])
    offset = timedelta(minutes=minutes, microseconds=rng.choice([-1, 0, 0, 1]))
    return datetime(2025, 3, day) + offset


def _random_event_id(rng: random.Random) -> int:
    return _FIRST_ID + rng.choice([7, rng.randrange(650), rng.randrange(650)])


def _events(rng: random.Random) -> list[dict]:
    events = []
    for event_id in range(_FIRST_ID, _FIRST_ID + 600):
        received_at = _random_boundary_time(rng)
        day_before = received_at - timedelta(hours=24, microseconds=rng.randrange(2))
        prefix = rng.choice(["u", "U", " u", "\tu", "ü", "Ü"])
        email = f"{prefix}{rng.randrange(250)}@mail.example"
        events.append(
            {
                "event_id": event_id,
                "sender": rng.choice(_SENDERS),
                "received_at": received_at,
                "event_time": rng.choice(
                    [
                        None,
                        received_at,
                        day_before,
                        _random_boundary_time(rng),
                        _DISTANT_PAST,
                    ]
                ),
                "op": rng.choice(["upsert"] * 5 + ["delete", "DELETE", None]),
                "retry_of": rng.choice(
                    [None, event_id, _random_event_id(rng)] + [event_id - 1] * 5
                ),
                "person_id": rng.choice([None, -1, -1, -1] + [rng.randrange(150)] * 4),
                "name": rng.choice(_NAMES * 3 + ["Ana"] * 30 + ["é" * 9000]),
                "age": rng.choice(
                    [30] * 6 + [None] * 3 + [-1, 0, 15, 16, 100, 101, 2**31 - 1]
                ),
                "office": rng.choice(_OFFICES),
                "email": rng.choice(
                    [None, "", "n/a", "none@mail.example", email, email]
                ),
                "address": rng.choice(
                    [
                        None,
                        {
                            "city": rng.choice(_CITIES),
                            "zip": rng.choice(["1", "", None]),
                        },
                    ]
                ),
                "tags": rng.choice([None, [], ["a", None, ""]]),
                "fte": rng.choice([None, 0.0, 0.75, 1.0, float("nan"), float("-inf")]),
                "active": rng.choice([None, True, False]),
                "hired_on": rng.choice([None, date(1969, 12, 31), date(2020, 2, 29)]),
                "badge": rng.choice([None, b"", bytes([rng.randrange(256)])]),
                "manager_id": rng.choice([None] + [rng.randrange(-1, 155)] * 15),
            }
        )
    with_duplicates = events + rng.choices(events, k=100) + [events[7]] * 200
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_json_line(rng: random.Random, values: dict[str, list]) -> str:
    def make_record() -> dict:
        keys = rng.sample(list(values), len(values))
        return {key: rng.choice(values[key]) for key in keys if rng.random() < 0.93}

    document = [make_record(), make_record()] if rng.random() < 0.1 else make_record()
    return json.dumps(document, ensure_ascii=rng.random() < 0.5)


def _generate_file_rows(rng: random.Random, values: dict[str, list]) -> list[dict]:
    contents = [EDGE_CASE_LINES, [""], ["a", "a", "b"], ["a", "b", "b"], ["a", "b"]]
    contents += [
        [_random_json_line(rng, values) for _ in range(rng.choice([1, 4, 8]))]
        for _ in range(40)
    ]
    contents += [rng.sample(lines, len(lines)) for lines in rng.choices(contents, k=15)]
    files = (
        make_file_rows(*entry, _random_boundary_time(rng), rng.choice(_SENDERS))
        for entry in enumerate(contents)
    )
    rows = [row for file in files for row in file]
    return [
        row | {"landed_at": _random_boundary_time(rng)} if rng.random() < 0.05 else row
        for row in rows
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    ids = [_random_event_id(rng) for _ in range(200)] + [
        None,
        str(_FIRST_ID),
        7.0,
        2**63,
        -5,
    ] * 4
    values = _PERSON_VALUES | {"event_id": ids, "dt": ["2025-03-01T00:00:00.000Z", 5]}
    payloads = [None, '\n{"event_id":1,\r\n"age":2}\n', *EDGE_CASE_LINES]
    payloads += [_random_json_line(rng, values) for _ in range(300)]
    messages = [
        {
            "topic": ["person", "person_audit"][index % 2],
            "partition_no": index // 2 % 3,
            "offset_no": index // 6,
            "appended_at": _random_boundary_time(rng),
            "value": payload,
        }
        for index, payload in enumerate(
            payload for payload in payloads for _ in range(2)
        )
    ]
    return messages + rng.choices(messages, k=100)


def _generate_corrections(rng: random.Random, events: list[dict]) -> list[dict]:
    delays = [
        timedelta(hours=h, microseconds=m) for h in (0, 5, 48) for m in (-1, 0, 1)
    ]
    return [
        {
            "correction_id": correction_id,
            "event_id": rng.choice([None, 1] + [event["event_id"]] * 8),
            "submitted_at": event["received_at"] + rng.choice(delays),
            "age": rng.choice([None, 20, 40]),
            "office": rng.choice([None, "", "TOP-1", "L-1"]),
        }
        for correction_id, event in enumerate(rng.choices(events, k=500))
    ]
