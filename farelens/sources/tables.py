"""Typed table readers.

Every reader binds columns by name and casts each to its declared type with
``try_cast``: a value that does not fit becomes NULL instead of failing the
job, and an unexpected type in one file can never change a column's type
downstream. Parquet is read with the vectorised reader, so only the columns
a query uses are scanned and filters reach the row groups. CSV is read as
text with a header and cast the same way; schema inference is never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens import schemas
from farelens.functions.columns import finite_decimal
from farelens.sources import versions


# The city's own headers, in lower case, that differ from this library's names.
CITY_NAMES = {"vendorid": "vendor_id", "ratecodeid": "ratecode_id", "pulocationid": "pu_location_id",
              "dolocationid": "do_location_id", "locationid": "location_id"}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _format_of(path: str) -> str:
    lowered = path.lower().rstrip("/")
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    return "parquet"


def conform(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``raw`` onto ``schema`` by column name, casting safely.

    Columns that already have the declared type pass through untouched;
    others are cast with ``try_cast``. A declared column that is missing
    from the input is an error, because a silently empty column would
    corrupt every result built on it.
    """
    present = {f.name.lower(): f for f in raw.schema.fields}
    columns = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            raise ValueError(f"input is missing column {field.name!r}")
        column = F.col(f"`{source.name}`")
        if source.dataType != field.dataType:
            column = column.try_cast(field.dataType)
        columns.append(column.alias(field.name))
    return raw.select(*columns)


def _read_raw(spark: SparkSession, path: str, fmt: str | None = None,
              multi_line: bool = False) -> DataFrame:
    fmt = fmt or _format_of(path)
    path = versions.resolve(spark, path)
    if fmt == "csv":
        return (spark.read.option("header", "true")
                .option("inferSchema", "false")
                .option("mode", "PERMISSIVE")
                .option("multiLine", multi_line)
                .csv(path))
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported table format {fmt!r}")


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read a Parquet or CSV table at ``path`` into ``schema``.

    ``multi_line`` lets CSV values hold line breaks; such a file is read by one
    task, so large tables without them should leave it off.
    """
    return conform(_read_raw(spark, path, fmt, multi_line), schema)


def read_city_trips(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Trips as the city publishes them, as trip records without a file month.

    The files carry no key: ``trip_id`` is a hash of the whole row, so equal rows
    share it and it does not depend on the file or its order. Numbers
    written as text become NULL unless they are finite decimals.
    """
    raw = _read_raw(spark, path, fmt)
    # A JSON array keeps missing values apart from neighbouring ones.
    whole = F.to_json(F.array(*(F.col(f"`{c}`").cast("string") for c in sorted(raw.columns, key=str.lower))))
    named = {CITY_NAMES.get(c.lower(), c.lower()): F.col(f"`{c}`") for c in raw.columns}
    columns = {"trip_id": F.xxhash64(whole), "file_month": F.lit(None).cast("string")}
    for field in schemas.TRIP_RECORDS.fields:
        if field.name not in columns:
            if field.name not in named:
                raise ValueError(f"input is missing column {field.name!r}")
            text = named[field.name].cast("string")
            columns[field.name] = (finite_decimal(text) if field.dataType == T.DoubleType()
                                   else named[field.name].try_cast(field.dataType))
    return raw.select(*(columns[name].alias(name) for name in schemas.TRIP_RECORDS.names))


def read_city_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The zone lookup as the city publishes it."""
    raw = _read_raw(spark, path, fmt)
    return conform(raw.toDF(*(CITY_NAMES.get(c.lower(), c) for c in raw.columns)), schemas.TAXI_ZONES)


def read_trip_records(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw trip records, one row per record as received."""
    return read_table(spark, path, schemas.TRIP_RECORDS, fmt)


def read_taxi_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The zone lookup: location_id, borough, zone, service_zone."""
    return read_table(spark, path, schemas.TAXI_ZONES, fmt)


def read_weather_daily(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Daily weather, one row per station and day."""
    return read_table(spark, path, schemas.WEATHER_DAILY, fmt)


def read_zone_aliases(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Caller-supplied zone nicknames: alias, target."""
    return read_table(spark, path, schemas.ZONE_ALIASES, fmt)


def read_tool_requests(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The log of questions sent to the quote service."""
    return read_table(spark, path, schemas.TOOL_REQUESTS, fmt, multi_line=True)


def read_enriched_trips(spark: SparkSession, path: str) -> DataFrame:
    """Enriched trips as stored by the trip preparation job."""
    return read_table(spark, path, schemas.ENRICHED_TRIPS, "parquet")


def read_integrated_trips(spark: SparkSession, path: str) -> DataFrame:
    """Integrated trips as stored by the weather integration job."""
    return read_table(spark, path, schemas.INTEGRATED_TRIPS, "parquet")
