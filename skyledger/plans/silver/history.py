"""Parse the legacy flight archive, which covers more than thirty years and has no flight numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.aviation import route_id
from skyledger.plans.silver.flights import validate_flight_codes
from skyledger.plans.silver.reading import (
    Field,
    TypedFeed,
    choice,
    codes,
    day,
    integer_field,
    number,
    read_fields,
    text_fields,
)
from skyledger.sources.feeds import ARCHIVE

# Map the legacy systems' cancellation codes to booleans.
CANCELLED_CODES = {
    "Y": True,
    "1": True,
    "TRUE": True,
    "N": False,
    "0": False,
    "FALSE": False,
}


def slv_flight_history(
    archive: DataFrame, airlines: DataFrame, airports: DataFrame
) -> TypedFeed:
    """Parse archived flights, keyed by legacy id. Carrier and airport codes may be null, but unknown codes are flagged."""
    fields = {
        "history_id": Field("legacy_flight_id"),
        **codes("carrier_code", "origin_airport_code", "destination_airport_code"),
        "flight_date": day("flight_date"),
        "delay_minutes": integer_field("delay_minutes"),
        "cancelled_flag": choice("cancelled", CANCELLED_CODES),
        "load_factor": number("load_factor", 5, 2),
        **text_fields("data_source"),
    }
    df = (
        read_fields(archive, fields)
        .fillna({"cancelled_flag": False})
        .withColumn("route_id", route_id())
    )
    df = validate_flight_codes(df, airlines, airports)
    return TypedFeed(ARCHIVE, df, ["history_id"], ["history_id", "flight_date"])
