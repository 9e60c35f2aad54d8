from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.model import gold, silver
from skyledger.model.calendar import Calendar
from skyledger.operators.lookups import END, EFFECTIVE_START
from skyledger.operators.quality import ValidationError
from skyledger.plans.acceptance import check_constraints, check_flight_fact
from skyledger.plans.gold import dimensions, events, utilization
from skyledger.plans.gold.calendar import calendar_days, extend_calendar, load_dim_date
from skyledger.plans.gold.flights import Match, load_flight_fact
from skyledger.plans.gold.history import load_history_fact, purge_flights
from skyledger.plans.gold.preflight import PreflightError
from skyledger.plans.gold.route_performance import (
    load_route_performance,
    rerun_changed_dates,
)
from skyledger.plans.quarantine import get_quarantine_spec
from skyledger.plans.result import LoadResult
from skyledger.plans.silver.maintenance import slv_aircraft_maintenance
from skyledger.sources.feeds import WORK_LINES, WORK_ORDERS
from tests.helpers import (
    T1,
    T2,
    T3,
    collect_multiset,
    collect_by_key,
    feed,
    frame,
    revisions,
)

pytestmark = pytest.mark.usefixtures("star")

FLIGHTS = gold.FACT_FLIGHT_OPERATIONS
AIRLINES_SCHEMA = "airline_code string, airline_name string, dq_valid_flag boolean"


def aircraft_states(spark, *states):
    ddl = f"""tail_number string, {EFFECTIVE_START} date, aircraft_type string, operator_airline_code string, manufacturer string,
              delivery_year smallint, retirement_year smallint, source_system string"""
    return frame(
        spark,
        ddl,
        *[
            dict(zip(("tail_number", EFFECTIVE_START, "aircraft_type"), state))
            for state in states
        ],
    )


def test_calendar_applies_date_range_fiscal_start_and_holidays(spark):
    holidays = frame(
        spark, "holiday_date date", (date(2024, 7, 1),), (date(2024, 7, 1),), (None,)
    )
    days = calendar_days(
        spark,
        Calendar(date(2024, 6, 30), date(2024, 7, 2), fiscal_start_month=7),
        holidays,
    )
    assert collect_by_key(
        days,
        "date_key",
        "fiscal_year",
        "fiscal_quarter",
        "holiday_flag",
        "business_day_flag",
    ) == {
        20240630: (2023, 4, False, False),
        20240701: (2024, 1, True, False),
        20240702: (2024, 1, False, True),
    }


def test_dimension_load_preserves_surrogate_keys_and_skips_invalid_updates(
    spark, warehouse
):
    def load_airlines(load_ts, *rows):
        return dimensions.load_dimension(
            warehouse, gold.DIM_AIRLINE, frame(spark, AIRLINES_SCHEMA, *rows), load_ts
        )

    load_airlines(T1, ("MM", "Old", True), ("ZZ", "Good", True))
    for _ in range(2):
        dimensions.add_unknown_member(warehouse, gold.DIM_AIRLINE, T1)
    updates = [("MM", "New", True), ("ZZ", "Bad", False), ("UNKNOWN", "Real", True)]
    assert load_airlines(T2, *updates) == LoadResult(
        rows_inserted=1, rows_updated=1, rows_left_out=1
    )
    assert load_airlines(T3, *updates) == LoadResult(rows_updated=2, rows_left_out=1)
    assert collect_by_key(
        warehouse.read(gold.DIM_AIRLINE),
        "airline_key",
        "airline_name",
        *gold.DIM_AIRLINE.stamps,
    ) == {
        -1: ("UNKNOWN", T1, T1),
        1: ("New", T1, T3),
        2: ("Good", T1, T1),
        3: ("Real", T2, T3),
    }


def test_aircraft_scd2_preserves_expired_keys_and_rejects_out_of_order_loads(
    spark, warehouse
):
    initial_date = date(2024, 1, 1)
    change_date = date(2024, 3, 1)
    dimensions.load_dim_aircraft(
        warehouse,
        aircraft_states(
            spark, ("N1", initial_date, "Jet"), ("N2", initial_date, "Jet")
        ),
        T1,
    )
    dimensions.load_dim_aircraft(
        warehouse, aircraft_states(spark, ("N1", change_date, "Freighter")), T2
    )
    with pytest.raises(
        ValidationError,
        match="N1 on 2024-02-01 is older than its version of 2024-03-01",
    ):
        dimensions.load_dim_aircraft(
            warehouse, aircraft_states(spark, ("N1", date(2024, 2, 1), "Glider")), T3
        )
    dimensions.load_dim_aircraft(
        warehouse, aircraft_states(spark, ("N3", initial_date, "Late")), T3
    )
    assert collect_by_key(
        warehouse.read(gold.DIM_AIRCRAFT),
        "aircraft_key",
        "tail_number",
        END,
        *gold.DIM_AIRCRAFT.stamps,
    ) == {
        1: ("N1", date(2024, 2, 29), T1, T2),
        2: ("N2", None, T1, T1),
        3: ("N1", None, T2, T2),
        4: ("N3", None, T3, T3),
    }


def test_preflight_rejects_ambiguous_lookups_before_writing(spark, warehouse):
    # Simulate corrupt dimensions: a duplicate airline, and two versions of a tail number that overlap by one day.
    airlines = frame(
        spark,
        AIRLINES_SCHEMA,
        ("AA", "One", True),
        ("AA", "Two", True),
        ("BB", "Three", True),
    )
    ranges = [("N1", 1, 5), ("N1", 5, None), ("N2", 1, 4), ("N2", 5, None)]
    ranges = [
        (tail, date(2024, 1, start), end and date(2024, 1, end))
        for tail, start, end in ranges
    ]
    versions = frame(
        spark, f"tail_number string, {EFFECTIVE_START} date, {END} date", *ranges
    )
    for spec, df in ((gold.DIM_AIRLINE, airlines), (gold.DIM_AIRCRAFT, versions)):
        warehouse.table(spec).write(df.withColumn(spec.surrogate, F.lit(1)))
    with pytest.raises(PreflightError) as exc_info:
        load_flight_fact(warehouse, revisions(spark, {}), T1)
    expected = {
        ("DUPLICATE_KEY", "dim_airline", "AA", 2),
        ("OVERLAPPING_VERSIONS", "dim_aircraft", "N1", 2),
    }
    assert (
        set(collect_multiset(exc_info.value.problems)) == expected
        and not warehouse.table(FLIGHTS).exists
    )


def test_calendar_extends_to_cover_fact_dates_using_its_original_settings(
    spark, warehouse
):
    holidays = frame(spark, "holiday_date date", (date(2031, 1, 1),))
    load_dim_date(warehouse, Calendar(fiscal_start_month=1), holidays, T1)
    load_flight_fact(warehouse, revisions(spark, {"flight_date": date(2031, 1, 5)}), T1)
    archived = revisions(spark, {"flight_date": date(1989, 12, 30)}).withColumnRenamed(
        "flight_id", "history_id"
    )
    load_history_fact(warehouse, archived, T1)
    days = collect_by_key(
        warehouse.read(gold.DIM_DATE), "date", "holiday_flag", "fiscal_year"
    )
    assert (min(days), max(days)) == (date(1989, 12, 30), date(2031, 1, 5))
    assert len(days) == (max(days) - min(days)).days + 1 and days[date(2031, 1, 1)] == (
        True,
        2031,
    )
    assert extend_calendar(warehouse, warehouse.read(FLIGHTS)) == LoadResult()


def test_flights_matching_the_same_target_row_are_quarantined(spark, warehouse):
    load_flight_fact(
        warehouse, revisions(spark, {"delay_minutes": 1}), T1, Match.SCHEDULE
    )
    batch = revisions(
        spark,
        {"delay_minutes": 2},
        {"delay_minutes": 3},
        {"schedule_id": "S", "delay_minutes": 4},
    )
    assert load_flight_fact(warehouse, batch, T2, Match.SCHEDULE) == LoadResult(
        rows_inserted=1, rows_left_out=2
    )
    assert collect_by_key(
        warehouse.read(FLIGHTS), "flight_key", "delay_minutes", "dw_updated_ts"
    ) == {1: (1, T1), 2: (4, T2)}
    assert warehouse.read(get_quarantine_spec(FLIGHTS)).count() == 2


def test_flights_with_missing_or_duplicate_schedule_id_are_quarantined(
    spark, warehouse
):
    flights = revisions(
        spark, {"schedule_id": "S"}, {"schedule_id": "S", "updated_ts": T2}, {}
    )
    assert load_flight_fact(warehouse, flights, T3, Match.SCHEDULE_DATE) == LoadResult(
        rows_inserted=1, rows_left_out=2
    )
    rejected_id = F.get_json_object("rejected_row", "$.flight_id")
    assert set(
        collect_multiset(
            warehouse.read(get_quarantine_spec(FLIGHTS)), rejected_id, "reason"
        )
    ) == {
        ("F0", "a later flight has its schedule id"),
        ("F2", "missing schedule_id"),
    }


def test_events_are_relinked_idempotently_and_unlinked_on_purge(spark, warehouse):
    flights = revisions(spark, {"flight_date": date(2024, 2, 29)}, {})
    ddl = "event_id string, flight_id string, event_type_code string, event_timestamp timestamp_ntz"
    events.append_events(
        warehouse,
        frame(spark, ddl, *[(f"E{n}", f"F{n}", None, T1) for n in range(3)]),
        T1,
    )
    load_flight_fact(warehouse, flights, T2)

    def collect_links():
        return collect_by_key(
            warehouse.read(gold.FACT_FLIGHT_EVENTS),
            "event_key",
            "flight_key",
            "dw_updated_ts",
        )

    assert [events.relink_late_events(warehouse).rows_updated for _ in range(2)] == [
        2,
        0,
    ]
    assert collect_links() == {1: (1, T1), 2: (2, T1), 3: (None, T1)}
    assert purge_flights(warehouse, date(2024, 3, 1)) == LoadResult(
        rows_updated=1, rows_deleted=1
    )
    assert purge_flights(warehouse, date(2024, 3, 1)) == LoadResult()
    assert collect_links() == {1: (None, T1), 2: (2, T1), 3: (None, T1)}
    assert collect_by_key(warehouse.read(FLIGHTS), "flight_id", "flight_key") == {
        "F1": 2
    }


def test_rerun_recomputes_old_and_new_dates_of_a_rescheduled_flight(spark, warehouse):
    march_dates = [date(2024, 3, day) for day in (1, 2, 3)]
    rescheduled = {"flight_id": "F0", "flight_date": march_dates[2], "updated_ts": T2}
    flights = revisions(
        spark,
        {"flight_date": march_dates[0]},
        {"flight_date": march_dates[1]},
        rescheduled,
    )
    load_route_performance(warehouse, flights.filter("ingest_seq < 2"), T1)
    assert rerun_changed_dates(warehouse, flights, T2, T3) == LoadResult(
        rows_inserted=1, rows_deleted=1
    )
    fact_df = warehouse.read(gold.FACT_ROUTE_PERFORMANCE)
    assert collect_by_key(fact_df, "date_key", "route_perf_key", "dw_created_ts") == {
        20240302: (2, T1),
        20240303: (3, T3),
    }


def test_daily_hours_sum_to_24_and_negative_available_hours_are_reported(
    spark, warehouse
):
    def make_flight(start, end, hours):
        times = {
            "actual_departure_ts": datetime(2024, 3, 1, *start),
            "actual_arrival_ts": datetime(2024, 3, 1, *end),
        }
        return {"tail_number": "N1", "block_hours": Decimal(hours), **times}

    def make_work_order(work_order_id, open_ts, close_ts):
        return {
            "work_order_id": work_order_id,
            "tail_number": "N1",
            "open_ts": open_ts,
            "close_ts": close_ts,
        }

    flights = revisions(
        spark, make_flight((8,), (10,), "2.00"), make_flight((13,), (15, 30), "2.50")
    )
    headers = [
        make_work_order("W1", "03/01/2024 11:00", "03/01/2024 12:00"),
        make_work_order("W2", "03/05/2024 20:00", "03/07/2024 02:00"),
    ]
    work_orders = slv_aircraft_maintenance(
        feed(spark, WORK_ORDERS, *headers), feed(spark, WORK_LINES)
    ).records()
    utilization.load_aircraft_utilization(warehouse, flights, work_orders, T1)
    utilization.load_aircraft_utilization(
        warehouse, flights, work_orders, T2, [20240301]
    )
    fact_df = warehouse.read(gold.FACT_AIRCRAFT_UTILIZATION)
    assert collect_by_key(
        fact_df,
        "date_key",
        "utilization_key",
        *utilization.HOUR_COLUMNS,
        "dw_updated_ts",
    ) == {
        20240301: (1, 4.5, 1, 2, 16.5, T2),
        20240305: (2, 0, 30, 0, -6, T1),
    }
    discrepancies = utilization.reconcile_daily_hours(fact_df)
    assert collect_by_key(discrepancies, "date_key", "negative_components") == {
        20240305: "available_hours"
    }
    assert (
        utilization.reconcile_daily_hours(
            fact_df.withColumn("ground_hours", F.lit(3))
        ).count()
        == 2
    )


def test_acceptance_checks_detect_corrupt_fact_rows(spark, warehouse):
    warehouse.table(silver.FLIGHT_OPERATIONS).write(
        revisions(spark, {"tail_number": "N1"})
    )
    ddl = "flight_key bigint, flight_id string, date_key int, airline_key int, source_system string"
    # Simulate a corrupt fact table: a duplicate flight with orphan foreign keys and an overlong source_system.
    warehouse.table(FLIGHTS).write(
        frame(
            spark,
            ddl,
            (1, "F0", 20240301, 7, "x" * 101),
            (2, "F0", 20240301, None, "x"),
        )
    )
    failures = collect_by_key(
        check_flight_fact(spark, warehouse.silver, warehouse.gold),
        "check_name",
        "failures",
    )
    expected = {
        "repeated_flight_ids": 1,
        "orphan_keys": 2,
        "null_airline_key": 1,
        "aircraft_misses": 2,
    }
    assert expected.items() <= failures.items()
    assert collect_by_key(
        check_constraints(warehouse, FLIGHTS).filter("NOT passed"),
        "check_name",
        "failures",
    ) == {
        "orphan_date_key": 2,
        "orphan_airline_key": 1,
        "long_source_system": 1,
        "repeated_flight_id": 1,
    }
