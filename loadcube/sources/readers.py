"""Readers for CSV, JSON Lines and Parquet. A missing source raises FileNotFoundError."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace, replace, when
from pyspark.sql.types import StructType

from loadcube import filesystem
from loadcube.functions.columns import named

Schema = StructType | str

# RFC 4180 with a header. Timestamps without an offset are UTC, regardless of session time zone.
CSV_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}
# An unquoted empty field is always null. Setting `nullValue` to a Unicode noncharacter prevents
# Spark from also reading quoted empty strings as null.
CSV_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\uffff", "mode": "FAILFAST"}


class Format(StrEnum):
    """Supported file formats. Each value is also the file extension."""

    CSV = "csv"
    JSON_LINES = "json"
    PARQUET = "parquet"


@dataclass(frozen=True)
class TimestampFormat:
    """Timestamp parsing options: a time zone for values with no offset, and a Spark pattern.

    Ambiguous local times resolve to the earlier instant. Without a pattern, ISO formats are parsed.
    """

    zone: str = "UTC"
    pattern: str | None = None

    def options(self) -> dict[str, str]:
        return {"timeZone": self.zone} | (
            {"timestampFormat": self.pattern} if self.pattern else {}
        )


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a StructType, parsing DDL strings such as `id bigint, ts timestamp`."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ValueError if a source is missing any required columns."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise ValueError(f"{source} lacks the columns {missing}")


def _create_reader(spark: SparkSession, schema: Schema | None) -> DataFrameReader:
    return spark.read if schema is None else spark.read.schema(schema)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with schema inference, which adds a pass and parses IDs like `06073` as numbers."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(
        filesystem.require_exists(spark, path), inferSchema=True
    )


def scan_csv_typed(
    spark: SparkSession,
    path: str,
    schema: Schema,
    multiline: bool = False,
    ts_format: TimestampFormat = TimestampFormat(),
) -> DataFrame:
    """Read the declared CSV columns, matching by name rather than Spark's default of position.

    The job fails on malformed values or if a file's header differs from the first file's.
    `multiline` allows line breaks in quoted fields, but makes files non-splittable.
    """
    declared = as_struct(schema)
    header = (
        spark.read.options(**CSV_DIALECT)
        .csv(filesystem.require_exists(spark, path))
        .schema
    )
    require_columns(header.names, declared.names, path)
    reader = spark.read.options(
        **CSV_READ_OPTIONS | ts_format.options(), enforceSchema=False
    )
    typed_df = reader.csv(
        path,
        _apply_declared_types(header, declared, declared.names),
        multiLine=multiline,
    )
    return typed_df.select(*map(named, declared.names))


def _apply_declared_types(
    stored: StructType, declared: StructType, columns: Collection[str]
) -> StructType:
    return StructType(
        [declared[field.name] if field.name in columns else field for field in stored]
    )


def scan_json_lines(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    ts_format: TimestampFormat = TimestampFormat(),
) -> DataFrame:
    """Read JSON Lines. String IDs remain strings even when the schema is inferred."""
    reader = _create_reader(spark, schema).options(
        **ts_format.options(), mode="FAILFAST"
    )
    return reader.json(filesystem.require_exists(spark, path))


def scan_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing `schema` avoids a schema inference job."""
    return _create_reader(spark, schema).parquet(filesystem.require_exists(spark, path))


def scan_parquet_recursive(
    spark: SparkSession, root: str, schema: Schema | None = None
) -> DataFrame:
    """Recursively read only the `*.parquet` files under `root`, without partition discovery."""
    reader = _create_reader(spark, schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.parquet(filesystem.require_exists(spark, root))


def scan_parquet_typed(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared Parquet columns and cast them to their declared types.

    Partition columns bypass type inference, so `geography=06073` keeps its leading zero.
    """
    declared = as_struct(schema)
    raw_df = scan_parquet(spark, path)
    require_columns(raw_df.columns, declared.names, path)
    sample_file = next(iter(raw_df.inputFiles()), "")
    partition_columns = [name for name in declared.names if f"/{name}=" in sample_file]
    typed_df = scan_parquet(
        spark, path, _apply_declared_types(raw_df.schema, declared, partition_columns)
    )
    return decode_partition_values(typed_df, partition_columns).to(declared)


def encode_partition_values(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Encode empty partition values as two double quotes, since Spark would write them as null.

    Quote-only values also get two extra quotes, so `decode_partition_values` can reverse this.
    """
    return _transform_quote_only_values(df, columns, lambda col: concat(col, lit('""')))


def decode_partition_values(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Reverse `encode_partition_values`. Partition pruning still works on the decoded columns."""
    return _transform_quote_only_values(
        df, columns, lambda col: regexp_replace(col, '^""', "")
    )


def _transform_quote_only_values(
    df: DataFrame, columns: Collection[str], transform: Callable[[Column], Column]
) -> DataFrame:
    def transform_if_quote_only(col: Column) -> Column:
        return when(replace(col, lit('"')) == "", transform(col)).otherwise(col)

    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return df.withColumns(
        {name: transform_if_quote_only(named(name)) for name in string_columns}
    )
