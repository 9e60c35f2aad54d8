"""Column expressions for aviation identifiers and timing rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.temporal import elapsed_minutes
from skyledger.functions.text import clean_code, parse_decimal

MAX_LATITUDE = 90
MAX_LONGITUDE = 180


def preferred_code(iata: Column | str, icao: Column | str) -> Column:
    """Return an airline's or airport's IATA code, falling back to its ICAO code."""
    return F.coalesce(clean_code(iata), clean_code(icao))


def normalize_tail(raw: Column | str) -> Column:
    """Trim and uppercase a tail number and remove its dashes, so that `n-123ab` matches `N123AB`."""
    return clean_code(F.replace(raw, F.lit("-")))


def parse_coordinate(text: Column, limit: int) -> Column:
    """Parse degrees to six decimal places; null if the absolute value exceeds `limit`."""
    degrees = parse_decimal(text, 9, 6)
    return F.when(F.abs(degrees) <= limit, degrees)


def route_id(
    origin: Column | str = "origin_airport_code",
    destination: Column | str = "destination_airport_code",
) -> Column:
    """Build a directional route ID such as `JFK-LHR`; null if either airport is null."""
    return F.concat(origin, F.lit("-"), destination)


def flight_id(
    carrier_col: str = "carrier_code",
    number_col: str = "flight_number",
    date_col: str = "flight_date",
) -> Column:
    """Build a flight leg's ID as the MD5 hash of `carrier:number:date`. Only the flight number may be null."""
    separator = F.lit(":")
    return F.md5(
        F.concat(
            carrier_col,
            separator,
            F.coalesce(number_col, F.lit("")),
            separator,
            F.col(date_col).cast("string"),
        )
    )


def coalesce_with_source(candidates: Mapping[str, Column]) -> tuple[Column, Column]:
    """Return the first non-null candidate and the label of its source."""
    labels = [F.when(value.isNotNull(), label) for label, value in candidates.items()]
    return F.coalesce(*candidates.values()), F.coalesce(*labels)


def taxi_minutes(
    start: Column | str, end: Column | str, fallbacks: Sequence[Column] = ()
) -> Column:
    """Return the minutes between two movement messages, falling back to the first provider-reported value."""
    return F.coalesce(elapsed_minutes(start, end), *fallbacks).try_cast("int")
