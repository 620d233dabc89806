"""Dataset specs and loaders that normalize any stored layout to long (stacked) format."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from loadcube import filesystem
from loadcube.functions.clock import from_wall_clock
from loadcube.functions.parsing import timestamp_from_parts
from loadcube.model import Dataset
from loadcube.operators.frames import scale
from loadcube.operators.layout import (
    add_trivial_dimensions,
    project_columns,
    unpivot_metrics,
)
from loadcube.operators.lookup import join_lookup, scaling_factor
from loadcube.sources.readers import (
    Format,
    TimestampFormat,
    scan_csv_typed,
    scan_json_lines,
    scan_parquet_typed,
)
from loadcube.timeaxis import (
    Annual,
    IntervalLabel,
    LocalClock,
    RepresentativeWeek,
    TimeAxis,
    TimeGrid,
    TimeInvariant,
)

TIME_PARTS = ("year", "month", "day", "hour")
TIME_KINDS = {
    "datetime": TimeGrid,
    "local_clock": LocalClock,
    "representative_week": RepresentativeWeek,
    "annual": Annual,
    "timeless": TimeInvariant,
}


@dataclass(frozen=True)
class TableFile:
    """A stored table's path, file format, DDL schema and optional column renames.

    `multiline` allows line breaks in quoted CSV fields. `time_format` is the Spark datetime
    pattern for non-ISO timestamps in CSV or JSON files.
    """

    path: str
    format: Format
    schema: str
    renames: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False
    time_format: str | None = None

    def read(self, spark: SparkSession, zone: str = "UTC") -> DataFrame:
        """Read the table, applying the schema by name. Timestamps without an offset use `zone`."""
        ts_format = TimestampFormat(zone, self.time_format)
        match Format(self.format):
            case Format.CSV:
                df = scan_csv_typed(
                    spark, self.path, self.schema, self.multiline, ts_format
                )
            case Format.JSON_LINES:
                df = scan_json_lines(spark, self.path, self.schema, ts_format)
            case Format.PARQUET:
                df = scan_parquet_typed(spark, self.path, self.schema)
        return project_columns(df, df.columns, self.renames)


@dataclass(frozen=True)
class DatasetSpec:
    """The files, layout and dimensions of a dataset. See `Dataset` for field definitions.

    A dataset on a `TimeGrid` stores either `ts` or `year`, `month`, `day` and `hour`. Values with
    no offset (strings, date parts or `timestamp_ntz`) are interpreted in the grid's time zone.
    """

    data: TableFile
    time: TimeAxis
    lookup: TableFile | None = None
    metrics: Sequence[str] | None = None
    trivial: Mapping[str, str] = field(default_factory=dict)
    rates: bool = False

    def to_json(self) -> str:
        """Serialize the spec to JSON, using the field names as keys."""
        kind = next(
            name for name, axis in TIME_KINDS.items() if isinstance(self.time, axis)
        )
        document = asdict(self) | {"time": {"kind": kind, **asdict(self.time)}}
        return json.dumps(document, indent=2, default=timedelta.total_seconds)

    @classmethod
    def from_json(cls, text: str) -> DatasetSpec:
        """Parse a JSON spec. `time.kind` is a `TIME_KINDS` key and `time.step` is in seconds."""
        document = json.loads(text)
        time = dict(document["time"])
        if "label" in time:
            time["label"] = IntervalLabel(time["label"])
        if "step" in time:
            time["step"] = timedelta(seconds=time["step"])
        tables = {
            key: TableFile(**document[key])
            for key in ("data", "lookup")
            if document.get(key)
        }
        return cls(**document | tables | {"time": TIME_KINDS[time.pop("kind")](**time)})


def read_spec(spark: SparkSession, path: str) -> DatasetSpec:
    """Read a dataset spec from a JSON file, resolving relative paths against its directory."""

    def resolve_path(table: TableFile | None) -> TableFile | None:
        if table is None or urlsplit(table.path).scheme:
            return table
        return replace(table, path=posixpath.join(posixpath.dirname(path), table.path))

    spec = DatasetSpec.from_json(filesystem.read_text(spark, path))
    return replace(spec, data=resolve_path(spec.data), lookup=resolve_path(spec.lookup))


def open_dataset(spark: SparkSession, spec: DatasetSpec) -> Dataset:
    """Open a dataset in its stored layout, which is the cheapest to filter and map."""
    has_time_grid = isinstance(spec.time, TimeGrid)
    zone = spec.time.zone if has_time_grid else "UTC"
    data = spec.data.read(spark, zone)
    if dict(data.dtypes).get("ts") == "timestamp_ntz":
        data = data.withColumn("ts", from_wall_clock("ts", zone))
    elif has_time_grid and "ts" not in data.columns:
        ts = timestamp_from_parts(*map(col, TIME_PARTS), zone)
        error_expr = raise_error(
            format_string("no such time: %s-%s-%s hour %s", *TIME_PARTS)
        )
        data = data.withColumn("ts", coalesce(ts, error_expr)).drop(*TIME_PARTS)
    lookup = spec.lookup.read(spark) if spec.lookup else None
    return Dataset(data, spec.time, lookup, spec.metrics, spec.trivial, spec.rates)


def stack_dataset(dataset: Dataset, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per stored value, with all dimensions, time columns and `extra_columns`.

    Applies the lookup's scaling factor, but no mapping, conversion, cleaning or aggregation.
    """
    df = dataset.data
    if dataset.lookup is not None:
        joined = join_lookup(df, dataset.lookup)
        df = scale(joined, scaling_factor(dataset.lookup), dataset.values)
    if dataset.pivoted:
        keys = [
            *extra_columns,
            *dataset.data_dimensions,
            *dataset.lookup_dimensions,
            *dataset.time.columns,
        ]
        df = unpivot_metrics(df, keys, dataset.metrics)
    with_dimensions = add_trivial_dimensions(df, dataset.trivial)
    return with_dimensions.select(
        *extra_columns, *dataset.dimensions, *dataset.time.columns, "value"
    )


def load_dataset(
    spark: SparkSession, spec: DatasetSpec, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Load a dataset in long format, regardless of its stored layout or time axis."""
    return stack_dataset(open_dataset(spark, spec), extra_columns)
