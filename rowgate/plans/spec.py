"""Job spec model and parser: flows of sources, steps and sinks. See the README for the format."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

from rowgate.errors import SpecError
from rowgate.functions.rules import Rule, parse_rule_entry
from rowgate.operators.enrichment import AddedField
from rowgate.sources.json_folders import ReadOptions

# Supported formats, step types and save modes (case-sensitive).
JSON, KAFKA = "JSON", "KAFKA"
VALIDATE_FIELDS = "validate_fields"
ADD_FIELDS = "add_fields"
OVERWRITE = "OVERWRITE"


@dataclass(frozen=True)
class Source:
    """A named input. Batch flows can only read JSON folders."""

    name: str
    path: str
    format: str = JSON
    options: ReadOptions = ReadOptions()


@dataclass(frozen=True)
class Validate:
    """A step that splits `input` into `<name>_ok` and `<name>_ko`."""

    name: str
    input: str
    rules: tuple[Rule, ...]

    @property
    def outputs(self) -> tuple[str, ...]:
        """Names of the accepted and rejected datasets."""
        return f"{self.name}_ok", f"{self.name}_ko"


@dataclass(frozen=True)
class AddFields:
    """A step that adds fields to `input` and registers the result as `name`."""

    name: str
    input: str
    fields: tuple[AddedField, ...]

    @property
    def outputs(self) -> tuple[str, ...]:
        """Name of the single output dataset."""
        return (self.name,)


@dataclass(frozen=True)
class Sink:
    """Writes all of `input` to each destination: topics if the format is KAFKA, otherwise paths."""

    input: str
    format: str
    destinations: tuple[str, ...]


@dataclass(frozen=True)
class Flow:
    """Sources, steps and sinks that share a dataset namespace."""

    name: str
    sources: tuple[Source, ...] = ()
    steps: tuple[Validate | AddFields, ...] = ()
    sinks: tuple[Sink, ...] = ()


def load_flows(
    spec_json: str, strict: bool = False, read_options: bool = True
) -> list[Flow]:
    """Parse a JSON spec, or raise `SpecError` with the location of the first error.

    Unknown keys are ignored, as are unknown rule names unless `strict` is set. If `read_options` is
    false, a source's `read` key is ignored too.
    """
    try:
        document = json.loads(spec_json, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError) as error:
        raise SpecError(f"The spec is not JSON: {error}") from error
    flow_nodes = _Node(document, "spec").objects("dataflows")
    return [_parse_flow(node, strict, read_options) for node in flow_nodes]


def read_bundled_spec(package: str, name: str) -> str:
    """Return the contents of the `<name>.json` spec bundled with `package`."""
    return resources.files(package).joinpath(f"{name}.json").read_text(encoding="utf-8")


def _reject_json_constant(token: str) -> None:
    raise ValueError(f"{token} is not a JSON value")


class _Node:
    """A JSON object wrapper that tracks its path in the spec for error messages."""

    def __init__(self, value: object, json_path: str) -> None:
        if not isinstance(value, dict):
            raise SpecError(f"{json_path} must be an object")
        self._members, self._place = value, json_path

    def has(self, key: str, expected_type: type = object) -> bool:
        return self._members.get(key) is not None and isinstance(
            self._members[key], expected_type
        )

    def text(self, key: str, *allowed: str) -> str:
        value = self._get(key, str, "a string")
        if allowed and value not in allowed:
            raise SpecError(
                f"{self._place}.{key} must be {' or '.join(allowed)}, not '{value}'"
            )
        return value

    def texts(self, key: str) -> tuple[str, ...]:
        values = self._get(key, list, "a list of strings")
        if not all(isinstance(value, str) for value in values):
            raise SpecError(f"{self._place}.{key} must be a list of strings")
        return tuple(values)

    def child(self, key: str) -> "_Node":
        return _Node(self._members.get(key), f"{self._place}.{key}")

    def objects(self, key: str) -> Iterator["_Node"]:
        for index, value in enumerate(self._get(key, list, "a list")):
            yield _Node(value, f"{self._place}.{key}[{index}]")

    def _get(self, key: str, expected_type: type, description: str):
        value = self._members.get(key)
        if not isinstance(value, expected_type):
            raise SpecError(f"{self._place}.{key} must be {description}")
        return value


def _parse_flow(node: _Node, strict: bool, read_options: bool) -> Flow:
    steps = node.objects("transformations") if node.has("transformations") else ()
    return Flow(
        name=node.text("name"),
        sources=tuple(
            _source(source, read_options) for source in node.objects("sources")
        ),
        steps=tuple(_parse_step(step, strict) for step in steps),
        sinks=tuple(map(_parse_sink, node.objects("sinks"))),
    )


def _source(node: _Node, read_options: bool) -> Source:
    has_options = read_options and node.has("read", dict)
    options = _parse_read_options(node.child("read")) if has_options else ReadOptions()
    return Source(
        node.text("name"), node.text("path"), node.text("format", JSON, KAFKA), options
    )


def _parse_read_options(node: _Node) -> ReadOptions:
    return ReadOptions(
        schema=node.text("schema") if node.has("schema") else None,
        types=node.text("types") if node.has("types") else None,
        expected_fields=(
            node.texts("expectedFields") if node.has("expectedFields") else ()
        ),
        lenient=node.has("parser")
        and node.text("parser", "STRICT", "LENIENT") == "LENIENT",
    )


def _parse_step(node: _Node, strict: bool) -> Validate | AddFields:
    name = node.text("name")
    step_type = node.text("type", VALIDATE_FIELDS, ADD_FIELDS)
    params = node.child("params")
    if step_type == ADD_FIELDS:
        entries = params.objects("addFields")
        fields = (
            AddedField(entry.text("name"), entry.text("function")) for entry in entries
        )
        return AddFields(name, params.text("input"), tuple(fields))
    rules = (
        rule
        for entry in params.objects("validations")
        for rule in parse_rule_entry(
            entry.text("field"), entry.texts("validations"), strict
        )
    )
    return Validate(name, params.text("input"), tuple(rules))


def _parse_sink(node: _Node) -> Sink:
    node.text("name")
    if node.text("format", JSON, KAFKA) == KAFKA:
        return Sink(node.text("input"), KAFKA, node.texts("topics"))
    node.text("saveMode", OVERWRITE)
    return Sink(node.text("input"), JSON, node.texts("paths"))
