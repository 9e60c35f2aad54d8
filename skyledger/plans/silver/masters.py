"""Master data: airlines, airports, routes, aircraft, event types, data products and customers."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import (
    MAX_LATITUDE,
    MAX_LONGITUDE,
    parse_coordinate,
    preferred_code,
    route_id,
)
from skyledger.operators.conform import apply_mapping
from skyledger.operators.dedup import dedup_latest
from skyledger.operators.lookups import (
    EFFECTIVE_START,
    lookup_join,
    validate_references,
)
from skyledger.operators.quality import apply_dq_rules, filter_valid
from skyledger.plans.silver.reading import (
    Field,
    TypedFeed,
    choice,
    codes,
    day,
    number,
    read_fields,
    tail,
    text_fields,
)
from skyledger.sources.feeds import INGESTION_ORDER, CUSTOMERS, REFERENCE_DATA, REGISTRY

# Map raw codes in the master data feeds to standardized values.
CARRIER_TYPES = {"P": "PASSENGER", "C": "CARGO", "H": "CHARTER"}
ROUTE_SCOPES = {"D": "DOMESTIC", "I": "INTERNATIONAL"}
STATUSES = {"ACTIVE": True, "INACTIVE": False}


def extract_master_feed(masters: DataFrame, feed_name: str) -> DataFrame:
    """Extract and flatten one feed from the shared master table, which has a struct column per feed."""
    return masters.filter(F.isnotnull(feed_name)).select(
        "ingest_seq", f"{feed_name}.*", "source_system", "ingested_ts"
    )


def _read_with_status(
    raw_df: DataFrame, fields: dict[str, Field], status_column: str = "status"
) -> DataFrame:
    """Parse `fields` and derive `active_flag` from the status column, defaulting to true."""
    return read_fields(
        raw_df, {**fields, "active_flag": choice(status_column, STATUSES)}
    ).fillna({"active_flag": True})


def slv_airline(masters: DataFrame) -> TypedFeed:
    """Parse airlines, keyed by their preferred code, and standardize the carrier type."""
    fields = codes("iata_code", "icao_code") | text_fields(
        "airline_name", "country", "alliance"
    )
    fields["carrier_type"] = choice("carrier_type_code", CARRIER_TYPES)
    df = _read_with_status(
        extract_master_feed(masters, "airline"), fields, "operating_status"
    )
    df = df.withColumn("airline_code", preferred_code("iata_code", "icao_code"))
    return TypedFeed(
        f"{REFERENCE_DATA}.airline",
        df,
        ["airline_code"],
        ["airline_code", "airline_name"],
    )


def slv_airport(masters: DataFrame) -> TypedFeed:
    """Parse airports, keyed by their preferred code. Rows with out-of-range coordinates are flagged as invalid."""
    fields = codes("iata_code", "icao_code") | text_fields(
        "airport_name", "city", "country", "region", "timezone"
    )
    fields["latitude"] = Field(
        "lat", parse=partial(parse_coordinate, limit=MAX_LATITUDE)
    )
    fields["longitude"] = Field(
        "lon", parse=partial(parse_coordinate, limit=MAX_LONGITUDE)
    )
    df = read_fields(extract_master_feed(masters, "airport"), fields)
    df = df.withColumn("airport_code", preferred_code("iata_code", "icao_code"))
    return TypedFeed(
        f"{REFERENCE_DATA}.airport", df, ["airport_code"], ["airport_code"]
    )


def slv_route(masters: DataFrame, airports: DataFrame) -> TypedFeed:
    """Parse routes as directed airport pairs, flagging any whose origin or destination is not a valid Silver airport."""
    airport_columns = ["origin_airport_code", "destination_airport_code"]
    fields = codes(*airport_columns) | text_fields("region", "route_type")
    fields["route_distance_miles"] = number("distance_miles", 10, 2)
    fields["domestic_international"] = choice("dom_intl_flag", ROUTE_SCOPES)
    df = read_fields(extract_master_feed(masters, "route"), fields).withColumn(
        "route_id", route_id()
    )
    df = validate_references(
        df, {column: (airports, "airport_code") for column in airport_columns}
    )
    return TypedFeed(f"{REFERENCE_DATA}.route", df, ["route_id"], airport_columns)


def slv_event_type(masters: DataFrame) -> TypedFeed:
    """Parse the event types used on the event bus."""
    fields = codes("event_type_code") | text_fields(
        "event_type_name", "event_category", "description"
    )
    df = _read_with_status(extract_master_feed(masters, "event_type"), fields)
    return TypedFeed(
        f"{REFERENCE_DATA}.event_type",
        df,
        ["event_type_code"],
        ["event_type_code", "event_type_name"],
    )


def slv_data_product(masters: DataFrame) -> TypedFeed:
    """Parse the catalog of data products that customers subscribe to."""
    fields = codes("product_code") | text_fields(
        "product_name", "domain", "delivery_type", "description"
    )
    df = _read_with_status(extract_master_feed(masters, "data_product"), fields)
    return TypedFeed(
        f"{REFERENCE_DATA}.data_product",
        df,
        ["product_code"],
        ["product_code", "product_name"],
    )


def slv_customer(accounts: DataFrame) -> TypedFeed:
    """Parse customers, keyed by their case-sensitive account id."""
    fields = {
        "customer_id": Field("sfdc_account_id"),
        **text_fields("customer_name", "customer_type", "country", "segment"),
    }
    return TypedFeed(
        CUSTOMERS,
        _read_with_status(accounts, fields),
        ["customer_id"],
        ["customer_id", "customer_name"],
    )


def get_airline_aliases(airlines: DataFrame) -> DataFrame:
    """Map each `alias` to a valid airline, matching on airline code first and then on an unambiguous ICAO code."""
    aliases = filter_valid(airlines).select(
        "airline_code",
        F.posexplode(F.array("airline_code", "icao_code")).alias("position", "alias"),
    )
    direct_match = F.max(F.when(F.col("position") == 0, F.col("airline_code")))
    unique_match = F.when(F.count("*") == 1, F.max("airline_code"))
    return aliases.groupBy("alias").agg(
        F.coalesce(direct_match, unique_match).alias("airline_code")
    )


def read_registry(registry: DataFrame) -> TypedFeed:
    """Parse aircraft registry rows, keyed by normalized tail number, leaving the operator code unresolved."""
    fields = {
        "tail_number": tail(),
        **text_fields(
            "aircraft_type", "manufacturer", "serial_number", "registry_country"
        ),
        **codes("operator_code"),
        "delivery_date": day("delivery_dt"),
        "retirement_date": day("retirement_dt"),
    }
    return TypedFeed(
        REGISTRY, read_fields(registry, fields), ["tail_number"], ["tail_number"]
    )


def with_operator_codes(registry: TypedFeed, airlines: DataFrame) -> TypedFeed:
    """Add `operator_airline_code`, flagging rows whose operator code does not resolve to a valid airline."""
    operator_lookup = get_airline_aliases(airlines).toDF(
        "operator_code", "operator_airline_code"
    )
    df = lookup_join(registry.rows, operator_lookup, ["operator_code"], hot_keys=True)
    df = apply_dq_rules(
        df,
        {
            "unlisted operator_code": F.isnotnull("operator_code")
            & F.isnull("operator_airline_code")
        },
    )
    return replace(registry, rows=df)


def slv_aircraft(registry: DataFrame, airlines: DataFrame) -> TypedFeed:
    """Parse the aircraft registry and resolve each aircraft's operator."""
    return with_operator_codes(read_registry(registry), airlines)


def aircraft_column_mapping() -> dict[str, Column | str]:
    """Map each aircraft dimension column to its Silver source column or expression."""
    passthrough_columns = (
        "tail_number",
        "operator_airline_code",
        "aircraft_type",
        "manufacturer",
        "source_system",
    )
    year_columns = {
        f"{event}_year": F.year(f"{event}_date").cast("smallint")
        for event in ("delivery", "retirement")
    }
    return {name: name for name in passthrough_columns} | year_columns


def aircraft_states(registry: TypedFeed) -> DataFrame:
    """Return the latest valid registry row for each tail number and ingestion date."""
    ingestion_columns = {
        EFFECTIVE_START: F.col("ingested_ts").cast("date"),
        **{name: name for name in INGESTION_ORDER},
    }
    mapped_df = apply_mapping(
        registry.valid_rows(), aircraft_column_mapping() | ingestion_columns
    )
    return dedup_latest(mapped_df, ["tail_number", EFFECTIVE_START], INGESTION_ORDER)
