"""Input table schemas and column groups shared across jobs.

All columns are nullable and no table has a primary key. ``airline`` is a carrier *code* in the
flights table and a carrier *name* in the airlines table.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns that break down arrival delay by cause, and all delay columns, in reporting order.
CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)
DELAYS = ("arrival_delay", "departure_delay", *CAUSES)

# Natural key of a flight. Duplicate and resubmitted records share it, and any column may be null.
FLIGHT_KEY = ("year", "month", "day", "airline", "flight_number", "origin_airport")

# Flight columns required by the standard reports.
REPORT_COLUMNS = (
    "year",
    "month",
    "airline",
    "origin_airport",
    "destination_airport",
    "cancelled",
    "cancellation_reason",
    *DELAYS,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


FLIGHTS = _build_schema(
    year=_INT,
    month=_INT,
    day=_INT,
    day_of_week=_INT,
    airline=_TEXT,
    flight_number=_LONG,
    tail_number=_TEXT,
    origin_airport=_TEXT,
    destination_airport=_TEXT,
    scheduled_departure=_INT,
    departure_time=_INT,
    departure_delay=_INT,
    taxi_out=_INT,
    wheels_off=_INT,
    scheduled_time=_INT,
    elapsed_time=_INT,
    air_time=_INT,
    distance=_INT,
    wheels_on=_INT,
    taxi_in=_INT,
    scheduled_arrival=_INT,
    arrival_time=_INT,
    arrival_delay=_INT,
    diverted=_INT,
    cancelled=_INT,
    cancellation_reason=_TEXT,
    air_system_delay=_INT,
    security_delay=_INT,
    airline_delay=_INT,
    late_aircraft_delay=_INT,
    weather_delay=_INT,
    reported_at=TimestampNTZType(),
    remarks=_TEXT,
)

AIRLINES = _build_schema(iata_code=_TEXT, airline=_TEXT)

AIRPORTS = _build_schema(
    iata_code=_TEXT,
    airport=_TEXT,
    city=_TEXT,
    state=_TEXT,
    country=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
)

# Flight change records: change_kind "delete" removes the flight; any other kind replaces it.
REVISIONS = StructType([*_build_schema(revision_id=_LONG, change_kind=_TEXT), *FLIGHTS])

# Raw CSV content, one row per line.
CSV_LINES = _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns in a schema."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]
