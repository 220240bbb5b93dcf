"""Field validation rules, each with a field, a null-safe condition and an error message."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from rowgate.errors import FieldError, SpecError
from rowgate.functions.conditions import any_of, values_where
from rowgate.functions.fields import Field, find_field

log = logging.getLogger(__name__)

# Rule names used in specs, and the error messages that consumers of rejected records match on.
NOT_EMPTY = "notEmpty"
NOT_NULL = "notNull"
MESSAGES = {NOT_EMPTY: "Field cannot be empty", NOT_NULL: "Field cannot be null"}

FAILURES = "failed_validations"
_FAILURE_TYPE = "struct<field:string,error:string>"
FAILURES_TYPE = f"array<{_FAILURE_TYPE}>"


@dataclass(frozen=True)
class Rule:
    """A validation rule for one field. `field` is a case-insensitive column name or dotted path."""

    field: str
    name: str

    def __post_init__(self) -> None:
        if self.name not in MESSAGES:
            raise SpecError(f"Unknown rule '{self.name}' on field '{self.field}'")

    def failure(self) -> Column:
        """Return the literal `(field, error)` struct attached to records that fail this rule."""
        return F.struct(F.lit(self.field), F.lit(MESSAGES[self.name])).cast(
            _FAILURE_TYPE
        )

    def fails(self, schema: StructType) -> Column:
        """Return true for rows that violate the rule and false otherwise, never null."""
        return self.fails_on(find_field(schema, self.field))

    def fails_on(self, field: Field) -> Column:
        """Like `fails`, but for an already resolved field."""
        value, data_type = field
        if self.name == NOT_NULL:
            if isinstance(data_type, VariantType):
                return value.isNull() | F.is_variant_null(value)
            return value.isNull()
        match data_type:
            case StringType():
                return value.eqNullSafe("")
            case BinaryType():
                return value.eqNullSafe(F.lit(b""))
            case VariantType():
                return value.try_cast("string").eqNullSafe("")
            case ArrayType() | MapType() | StructType():
                type_name = data_type.typeName()
                raise FieldError(
                    f"{NOT_EMPTY} cannot check '{self.field}', whose type is {type_name}"
                )
        # Numbers, booleans and times are never empty; comparing them with "" is an ANSI error.
        return F.lit(False)


def not_null(field: str) -> Rule:
    """Build a rule that rejects null and missing values. "", 0, NaN and empty arrays pass."""
    return Rule(field, NOT_NULL)


def not_empty(field: str) -> Rule:
    """Build a rule that rejects only "" and zero-length bytes. Null and whitespace pass."""
    return Rule(field, NOT_EMPTY)


def parse_rule_entry(
    field: str, names: Iterable[str], strict: bool = False
) -> list[Rule]:
    """Return the deduplicated rules of one `{field, validations}` entry.

    Unknown names are logged and ignored, or raise `SpecError` if `strict` is set.
    """
    names = set(names)
    unknown = sorted(map(repr, names - MESSAGES.keys()))
    if unknown and strict:
        raise SpecError(f"Unknown rule {', '.join(unknown)} on field '{field}'")
    if unknown:
        log.warning("Ignoring unknown rule %s on field '%s'", ", ".join(unknown), field)
    return [Rule(field, name) for name in MESSAGES if name in names]


def fails_any(schema: StructType, rules: Sequence[Rule]) -> Column:
    """Return whether a row violates at least one rule. The result is never null."""
    return any_of([rule.fails(schema) for rule in rules])


def collect_failures(schema: StructType, rules: Sequence[Rule]) -> Column:
    """Return a `(field, error)` struct per violated rule, in rule order; empty if all pass."""
    return build_failure_array([(rule, rule.fails(schema)) for rule in rules])


def build_failure_array(checks: Sequence[tuple[Rule, Column]]) -> Column:
    """Like `collect_failures`, but for rules already paired with their failure conditions."""
    return values_where((fails, rule.failure()) for rule, fails in checks).cast(
        FAILURES_TYPE
    )
