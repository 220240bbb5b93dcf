"""Serialize rows to JSON for messages and files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.functions.conditions import any_of
from rowgate.functions.json_reading import STRICT_OPTIONS, append_members

# Options for parsing the output of `row_as_json`, which writes NaN and infinities as strings.
READ_BACK_OPTIONS = STRICT_OPTIONS | {"allowNonNumericNumbers": "true"}


def row_as_json(*columns: Column | str) -> Column:
    """Serialize `columns` (all by default) as a compact JSON object.

    Keys keep their column order, null fields are omitted, and timestamps are written in UTC.
    """
    options = {"timeZone": "UTC", "ignoreNullFields": "true"}
    return F.to_json(F.struct(*(columns or ["*"])), options)


def extend_json_object(json_col: str, *columns: Column | str) -> Column:
    """Append `columns` to the JSON object in `json_col`, leaving existing members unchanged."""
    members = F.substr(row_as_json(*columns), F.lit(2))
    any_non_null = any_of([F.isnotnull(column) for column in columns])
    return F.when(any_non_null, append_members(F.col(json_col), members)).otherwise(
        F.col(json_col)
    )


def decode_json_column(json_col: str, schema: StructType | str) -> Column:
    """Deserialize the JSON in `json_col` using `schema`, a StructType or DDL string."""
    return F.from_json(json_col, schema, READ_BACK_OPTIONS)
