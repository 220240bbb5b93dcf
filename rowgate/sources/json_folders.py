"""Read and write JSON Lines folders as typed DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowgate.errors import UnreadableSource
from rowgate.functions.fields import column_named
from rowgate.functions.json_members import JsonType
from rowgate.functions.json_reading import (
    PARSE_ERROR_FIELD,
    CORRUPT_RECORD_COLUMN,
    SENTINEL_FIELD,
)
from rowgate.functions.json_writing import row_as_json
from rowgate.operators.parsing import RECORD, RECORD_TEXT, explode_records, is_malformed
from rowgate.sources.inference import top_level_kinds
from rowgate.sources.line_folders import (
    LINE,
    read_lines,
    reading,
    require_lines,
    write_lines,
)

# Maps observed JSON types to Spark types. Other combinations are read as strings to preserve the
# values: 30 stays 30 when mixed with 30.5, and "" stays "" when mixed with arrays.
_COLUMN_TYPES = {
    JsonType.BOOLEAN: BooleanType(),
    JsonType.LONG: LongType(),
    JsonType.WIDE: DecimalType(38, 0),
    JsonType.WIDE | JsonType.LONG: DecimalType(38, 0),
    JsonType.FRACTION: DoubleType(),
    JsonType.ARRAY: VariantType(),
    JsonType.OBJECT: VariantType(),
}


@dataclass(frozen=True)
class ReadOptions:
    """Schema and parsing options for a JSON Lines source.

    schema: explicit DDL schema. Skips inference; undeclared keys are dropped.
    keys: the only top-level keys to infer and read. By default every key becomes a column.
    types: DDL column definitions that override inferred columns of the same name.
    expected_fields: keys to add as null columns if no record contains them.
    lenient: use Spark's built-in reader and inference, which assume well-formed input. They ignore
        trailing text, partially parse some malformed lines, and fail on ambiguous keys.
    """

    schema: str | None = None
    keys: tuple[str, ...] | None = None
    types: str | None = None
    expected_fields: tuple[str, ...] = ()
    lenient: bool = False

    @property
    def asks_for_columns(self) -> bool:
        """Whether a flow must parse records into typed columns instead of passing them through."""
        return bool(self.schema or self.keys or self.types or self.lenient)


def parse_declared_schema(ddl: str) -> StructType:
    """Parse a source's DDL column definitions into a schema."""
    try:
        schema = StructType.fromDDL(ddl)
    except AnalysisException as error:
        raise UnreadableSource(f"Invalid columns '{ddl}'") from error
    if not isinstance(schema, StructType):
        raise UnreadableSource(f"'{ddl}' is a type, not a list of columns")
    return schema


def read_json_lines(
    spark: SparkSession, location: str, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read raw JSON Lines into a DataFrame, inferring objects and arrays as VARIANT.

    `_corrupt_record` holds the text of a malformed line and is null for well-formed records.
    """
    lines_df = read_lines(spark, location, LINE)
    schema = (
        parse_declared_schema(options.schema)
        if options.schema
        else _infer_schema(lines_df, location, options)
    )
    if options.lenient:
        fields = [
            StructField(CORRUPT_RECORD_COLUMN, StringType()),
            *_record_schema(schema, lines_df.columns),
        ]
        reader = spark.read.schema(StructType(fields))
        return reader.json(location, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN)
    return parse_json_lines(lines_df, schema)


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the first column as JSON. Other columns pass through and override same-named keys."""
    json_col, *other_cols = lines_df.columns
    corrupt_record = F.when(is_malformed(), F.col(RECORD_TEXT)).alias(
        CORRUPT_RECORD_COLUMN
    )
    records_df = explode_records(lines_df, json_col, _record_schema(schema, other_cols))
    return records_df.select(
        corrupt_record, f"{RECORD}.*", *map(column_named, other_cols)
    ).drop(SENTINEL_FIELD, PARSE_ERROR_FIELD)


def write_json_lines(df: DataFrame, location: str) -> None:
    """Overwrite a folder with `df` as JSON Lines, even if `df` is empty. Omit null fields."""
    write_lines(df.select(row_as_json()), location)


def _record_schema(schema: StructType, other_cols: Sequence[str]) -> StructType:
    """Return `schema` without fields shadowed by `other_cols` or the corrupt record column."""
    shadowed = {name.lower() for name in (CORRUPT_RECORD_COLUMN, *other_cols)}
    return StructType([field for field in schema if field.name.lower() not in shadowed])


def _infer_schema(
    lines_df: DataFrame, location: str, options: ReadOptions
) -> StructType:
    with reading(location):
        inferred_types = _infer_types(lines_df, location, options)
    types = dict.fromkeys(options.expected_fields, StringType()) | inferred_types
    if options.types:
        types |= {
            field.name: field.dataType for field in parse_declared_schema(options.types)
        }
    if not types:
        require_lines(lines_df.sparkSession, location)
    return StructType([StructField(name, types[name]) for name in sorted(types)])


def _infer_types(
    lines_df: DataFrame, location: str, options: ReadOptions
) -> dict[str, DataType]:
    if options.lenient:
        require_lines(lines_df.sparkSession, location)
        return {
            field.name: field.dataType
            for field in lines_df.sparkSession.read.json(location).schema
        }
    kinds_by_key = top_level_kinds(lines_df, LINE, options.keys)
    return {
        key: _COLUMN_TYPES.get(kinds & ~JsonType.NULL, StringType())
        for key, kinds in kinds_by_key.items()
    }
