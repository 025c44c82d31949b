"""Schemas for the known tables, and helpers that apply them by column name.

GTFS does not specify column order or which optional columns are present, so schemas are never applied by
position. Identifiers remain strings: ``007``, ``7`` and ``NA`` are three different IDs.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from linkshed.functions.days import DAYS
from linkshed.functions.parsing import (
    lenient_date,
    lenient_double,
    service_time_seconds,
)

DATE_PREFIX = "date:"
FEED_DATE = DATE_PREFIX + "yyyyMMdd"
# GeoJSON MultiPolygon nesting: polygons, rings, vertices, [longitude, latitude].
GEOMETRY_TYPE = "array<array<array<array<double>>>>"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class TableSchema:
    """Column types by name. Each time column in ``clocks`` gets a derived ``<name>_secs`` column."""

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    clocks: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {dtype.partition(':')[0]}" for name, dtype in self.types.items()
        )

    @property
    def identifier(self) -> str:
        return next(iter(self.required))

    @property
    def dates(self) -> list[str]:
        return [
            name for name, dtype in self.types.items() if dtype.startswith(DATE_PREFIX)
        ]


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


FEED_SCHEMAS = {
    "stops": TableSchema(
        required={"stop_id": "string", "stop_lat": "double", "stop_lon": "double"},
        optional=_text(
            "stop_code",
            "stop_name",
            "stop_desc",
            "zone_id",
            "location_type",
            "parent_station",
            "platform_code",
        ),
    ),
    "routes": TableSchema(
        required={**_text("route_id", "route_short_name"), "route_type": "int"},
        optional=_text(
            "route_long_name",
            "route_desc",
            "route_url",
            "route_color",
            "route_text_color",
        ),
    ),
    "trips": TableSchema(
        required=_text("trip_id", "route_id", "service_id"),
        optional={
            "direction_id": "int",
            **_text("trip_headsign", "block_id", "shape_id"),
        },
    ),
    "calendar": TableSchema(
        required={
            "service_id": "string",
            **dict.fromkeys(DAYS, "int"),
            "start_date": FEED_DATE,
            "end_date": FEED_DATE,
        },
    ),
    "calendar_dates": TableSchema(
        required={
            "service_id": "string",
            "exception_date": FEED_DATE,
            "exception_type": "int",
        },
        aliases={"date": "exception_date"},
    ),
    "stop_times": TableSchema(
        required={
            **_text("trip_id", "arrival_time", "departure_time", "stop_id"),
            "stop_sequence": "int",
        },
        optional={"pickup_type": "int", "drop_off_type": "int"},
        clocks=("arrival_time", "departure_time"),
    ),
    "shapes": TableSchema(
        required={
            "shape_id": "string",
            "shape_pt_lat": "double",
            "shape_pt_lon": "double",
            "shape_pt_sequence": "int",
        },
    ),
}

SUMMARY_SCHEMA = TableSchema(
    required={
        "route_type": "int",
        **_text("from_loc_code", "to_loc_code", "from_locality", "to_locality"),
        "weekday": "int",
        "weekend": "int",
        "number_of_routes": "bigint",
        "number_of_trips_per_day": "bigint",
        "travel_time_min": "bigint",
        "travel_time_max": "bigint",
        "travel_time_median": "bigint",
    },
)

SCHEMAS = {
    **FEED_SCHEMAS,
    "frequencies": TableSchema(
        required={**_text("trip_id", "start_time", "end_time"), "headway_secs": "int"},
        clocks=("start_time", "end_time"),
    ),
    "localities": TableSchema(
        required={
            "feature_id": "bigint",
            **_text("loc_code", "locality"),
            "geom": GEOMETRY_TYPE,
        },
        optional=_text("council"),
    ),
    "stop_localities": TableSchema(
        required=_text("stop_id", "loc_code"),
        optional={"feature_id": "bigint", "locality": "string"},
    ),
    "published_links": SUMMARY_SCHEMA,
}


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    column = col(name)
    if target_type.startswith(DATE_PREFIX):
        return lenient_date(
            column.cast("string"), target_type.removeprefix(DATE_PREFIX)
        )
    if (source_type, target_type) == ("string", "double"):
        return lenient_double(column)
    return column.try_cast(target_type)


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to a Spark type or ``date:<format>``. Invalid values become null."""
    source_types = dict(df.dtypes)
    casts = {
        name: _cast_column(name, source_types[name], target_type)
        for name, target_type in target_types.items()
        if source_types[name] != target_type.partition(":")[0]
    }
    return df.withColumns(casts) if casts else df


def ensure_schema_columns(df: DataFrame, table: str) -> DataFrame:
    """Resolve column aliases, validate the required columns of ``table`` and add missing optional ones as nulls."""
    schema = SCHEMAS[table]
    renames = {
        alias: name for alias, name in schema.aliases.items() if name not in df.columns
    }
    df = df.withColumnsRenamed(renames) if renames else df
    existing_cols = set(df.columns)
    missing_cols = [name for name in schema.required if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"Table {table} lacks required columns: {', '.join(missing_cols)}"
        )
    null_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in schema.optional.items()
        if name not in existing_cols
    }
    return df.withColumns(null_cols) if null_cols else df


def apply_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform ``df`` to the schema of ``table``. Extra columns and unknown tables pass through unchanged."""
    if table not in SCHEMAS:
        return df
    schema = SCHEMAS[table]
    df = cast_columns(ensure_schema_columns(df, table), schema.types)
    return _with_seconds(df, *schema.clocks) if schema.clocks else df


def _with_seconds(df: DataFrame, first_col: str, *other_cols: str) -> DataFrame:
    """Add a ``_secs`` column per time column. A row's times usually match, in which case they are parsed only once."""
    df = df.withColumn(f"{first_col}_secs", service_time_seconds(col(first_col)))
    for time_col in other_cols:
        reused_secs = when(col(time_col) == col(first_col), col(f"{first_col}_secs"))
        df = df.withColumn(
            f"{time_col}_secs",
            reused_secs.otherwise(service_time_seconds(col(time_col))),
        )
    return df
