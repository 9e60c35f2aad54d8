"""Test the Silver jobs against explicit expected results. All raw rows, including malformed ones, are synthetic."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from skyledger.model import silver
from skyledger.plans.quarantine import get_quarantine_spec
from skyledger.plans.silver import masters
from skyledger.plans.silver.events import extract_event_payload, slv_flight_events
from skyledger.plans.silver.flights import slv_flight_operations
from skyledger.plans.silver.layer import write_silver
from skyledger.plans.silver.maintenance import slv_aircraft_maintenance
from skyledger.sources import feeds
from tests.helpers import T1, T2, collect_multiset, collect_by_key, feed, frame


@pytest.fixture
def airlines(spark):
    rows = [
        ("AA", "AAL", True),
        ("BB", "TWO", True),
        ("CC", "TWO", True),
        ("DD", "AA", True),
        ("XX", "XXX", False),
    ]
    return frame(
        spark, "airline_code string, icao_code string, dq_valid_flag boolean", *rows
    )


@pytest.fixture
def airports(spark):
    return frame(
        spark,
        "airport_code string, dq_valid_flag boolean",
        ("JFK", True),
        ("LHR", True),
    )


def test_deduplication_keeps_latest_complete_row_even_if_invalid(spark, warehouse):
    accounts_df = feed(
        spark,
        feeds.CUSTOMERS,
        {"sfdc_account_id": "a", "customer_name": "Old", "status": "active"},
        {"sfdc_account_id": " a ", "customer_name": "New", "status": "asleep"},
        {"sfdc_account_id": "a", "customer_name": " "},
        {
            "sfdc_account_id": "A",
            "customer_name": "Late",
            "status": "INACTIVE",
            "ingested_ts": T2,
        },
        {"sfdc_account_id": "A", "customer_name": "Early"},
    )
    for load_ts in (T1, T2):
        records_df, rejects_df = masters.slv_customer(
            accounts_df.union(accounts_df)
        ).records_and_rejects()
        result = write_silver(
            warehouse, silver.CUSTOMER, records_df, rejects_df, load_ts
        )
        assert (result.rows_affected, result.rows_left_out) == (2, 1)
    columns = [
        "customer_name",
        "active_flag",
        "dq_reject_reason",
        "created_ts",
        "updated_ts",
    ]
    assert collect_by_key(warehouse.read(silver.CUSTOMER), "customer_id", *columns) == {
        "a": ("New", True, "unreadable status", T1, T2),
        "A": ("Late", False, None, T1, T2),
    }
    quarantine_df = warehouse.read(get_quarantine_spec(silver.CUSTOMER))
    assert collect_multiset(quarantine_df, "feed", "reason", "quarantined_ts") == {
        ("brz_customer", "missing customer_name", T1): 1
    }


def test_operators_resolve_by_airline_code_then_unique_icao_code(spark, airlines):
    codes = ["aa", "AAL", "TWO", "XX", None]
    registry_df = feed(
        spark,
        feeds.REGISTRY,
        *[{"tail_number": f"N-{code}", "operator_code": code} for code in codes],
    )
    aircraft_df = masters.slv_aircraft(registry_df, airlines).records()
    assert collect_by_key(
        aircraft_df, "tail_number", "operator_airline_code", "dq_valid_flag"
    ) == {
        "NAA": ("AA", True),
        "NAAL": ("AA", True),
        "NTWO": (None, False),
        "NXX": (None, False),
        "NNONE": (None, True),
    }


def test_flight_times_follow_source_priority(spark, airlines, airports):
    def make_schedule_row(flight_number, destination="LHR", **extra_fields):
        leg = {
            "carrier_code": "AA",
            "flight_number": flight_number,
            "scheduled_departure": "2024-04-20 10:00:00",
        }
        return {
            **leg,
            "origin_airport_code": "JFK",
            "destination_airport_code": destination,
            **extra_fields,
        }

    def make_message(flight_number, message_type, time_of_day):
        leg = {
            "carrier_code": "AA",
            "flight_number": flight_number,
            "flight_date": "20240420",
        }
        return {
            **leg,
            "message_type": message_type,
            "message_ts": f"04/20/2024 {time_of_day}",
        }

    def make_track(provider, **extra_fields):
        return {"provider": provider, "flight_date": "2024-04-20", **extra_fields}

    schedule = [
        make_schedule_row("1", "CDG"),
        make_schedule_row("1"),
        make_schedule_row("2", tail_number="N2"),
        make_schedule_row("3", None),
    ]
    oooi_times = {"OUT": "10:20", "OFF": "10:35", "ON": "12:40", "IN": "12:50"}
    messages = [
        make_message("1", "OUT", "11:11"),
        *[make_message("1", *entry) for entry in oooi_times.items()],
    ]
    messages += [
        make_message("2", "OUT", "10:20"),
        make_message("9", "OUT", "10:00"),
        make_message("2", "IN", "25:00"),
    ]
    tracks = [
        make_track(
            "FLIGHTAWARE",
            callsign="AAL2",
            actual_departure="2024-04-20T10:22:00Z",
            taxi_out_minutes="7",
        ),
        make_track(
            "FR24",
            tail_number="n-2",
            actual_arrival="2024-04-20T12:55:00Z",
            taxi_out_minutes="9",
        ),
        make_track("FR24", callsign="TWO1"),
    ]
    raw_feeds = zip(
        (feeds.SCHEDULE, feeds.MOVEMENTS, feeds.TRACKING), (schedule, messages, tracks)
    )
    flights = slv_flight_operations(
        *[feed(spark, name, *rows) for name, rows in raw_feeds], airlines, airports
    )
    records_df, rejects_df = flights.records_and_rejects()

    columns = [
        "delay_minutes",
        "taxi_out_minutes",
        "taxi_in_minutes",
        "block_hours",
        "actual_arrival_source",
    ]
    assert collect_by_key(
        records_df,
        "flight_number",
        *columns,
        "actual_departure_source",
        "source_system",
    ) == {
        "1": (20, 15, 10, Decimal("2.50"), "OOOOI", "OOOOI", "OOOOI,SCHEDULE"),
        "2": (
            20,
            7,
            None,
            Decimal("2.58"),
            "FR24",
            "OOOOI",
            "FLIGHTAWARE,FR24,OOOOI,SCHEDULE",
        ),
    }
    assert collect_multiset(rejects_df, "feed", "reason") == Counter(
        [
            (feeds.SCHEDULE, "displaced by another route"),
            (feeds.SCHEDULE, "missing destination_airport_code"),
            (feeds.MOVEMENTS, "missing message_ts; unreadable message_ts"),
            (feeds.MOVEMENTS, "no scheduled leg"),
            (feeds.TRACKING, "no scheduled leg"),
        ]
    )


def test_payload_must_be_a_single_well_formed_json_object(spark):
    valid = '{"event_count": "3", "event_timestamp": "2024-04-20T10:00:00Z", "extra": {"event_count": 9}}'
    invalid = [
        valid[:-1],
        f"{valid} x",
        f"{valid}{valid}",
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        None,
    ]
    # Synthetic injection payloads that try to close or extend the JSON wrapper used for parsing.
    invalid += [
        valid + suffix
        for suffix in ('],"x":[1', '],"closed":true} junk', ',{"_seal":"0"}]', "]", ",")
    ]
    invalid += [
        "null",
        "7",
        "",
        '{1.5: "x"}',
        valid.replace('"3"', "03.0"),
        valid.replace('"3"', "3."),
    ]
    payloads = [valid, f" {valid}\n", *invalid]
    messages = [
        {"message_id": str(i), "payload": payload} for i, payload in enumerate(payloads)
    ]
    events = slv_flight_events(feed(spark, feeds.EVENTS, *messages))
    parsed = collect_by_key(
        events.records(), "event_id", "event_timestamp", "event_count"
    )
    assert parsed == dict.fromkeys("01", (datetime(2024, 4, 20, 10), 3))
    quarantined = [
        json.loads(row.rejected_row).get("payload")
        for row in events.rejects().collect()
    ]
    assert Counter(quarantined) == Counter(invalid)


def test_payload_extraction_preserves_numeric_literals_and_string_content(spark):
    values = ["12.50", "1e2", "-0", "7", "-1.0E-2", "1" * 30]
    long_string = ':1.5}, "a":2.0, \\' + "x" * 100_000
    payloads = [
        f'{{"producer_system": {json.dumps(long_string)}, "n": [1.0], "flight_number" : {value} }}'
        for value in values
    ]
    fields_df = extract_event_payload(frame(spark, "payload string", *zip(payloads)))
    assert collect_multiset(fields_df, "flight_number", "producer_system") == Counter(
        (value, long_string) for value in values
    )


def test_work_orders_aggregate_line_items(spark):
    def make_line(line_type, technician_id=None, hours=None, order_id="W1"):
        return {
            "work_order_id": order_id,
            "line_type": line_type,
            "technician_id": technician_id,
            "labor_hours": hours,
        }

    labor_lines = [
        make_line("LABOR", "T2", "3"),
        make_line("labor", "T2", "3"),
        make_line("LABOR", "T1", "5"),
        make_line("LABOR", None, "7"),
    ]
    tied_lines = [
        make_line("LABOR", technician_id, "1", "W2") for technician_id in ("T9", "T3")
    ]
    other_lines = [
        make_line("MATERIAL", "T1", "99"),
        make_line("MATERIAL"),
        make_line("DISCREPANCY"),
        make_line("LABOR", order_id="W9"),
    ]
    lines_df = feed(spark, feeds.WORK_LINES, *labor_lines, *tied_lines, *other_lines)
    headers_df = feed(
        spark,
        feeds.WORK_ORDERS,
        *[{"work_order_id": f"W{n}", "tail_number": "N1"} for n in (1, 2, 3)],
    )
    orders_df, rejects_df = slv_aircraft_maintenance(
        headers_df, lines_df.union(lines_df)
    ).records_and_rejects()
    columns = [
        "total_labor_hours",
        "primary_technician_id",
        "parts_count",
        "discrepancy_count",
    ]
    assert collect_by_key(orders_df, "maintenance_id", *columns) == {
        "W1": (18, "T2", 2, 1),
        "W2": (2, "T3", 0, 0),
        "W3": (None, None, 0, 0),
    }
    assert set(collect_multiset(rejects_df, "reason")) == {("no work order",)}
