"""Test the streaming jobs with out-of-order input, rows replayed in later batches, and crashes between writes."""

import json
from contextlib import suppress
from dataclasses import replace
from datetime import date
from hashlib import md5
from itertools import count

import pytest
from pyspark.sql import functions as F

from skyledger.model import gold, silver
from skyledger.plans.loads import upsert
from skyledger.plans.quarantine import get_quarantine_spec
from skyledger.queries import silver_sql, streams_sql
from skyledger.queries.loading import FLIGHT_DIMENSIONS, build_temp_warehouse
from skyledger.sources.feeds import ARCHIVE, EVENTS, MOVEMENTS, REGISTRY, FeedReader
from skyledger.streaming.aircraft import AIRCRAFT_HISTORY, AircraftVersionStream
from skyledger.streaming.event_bus import BusTrafficStream, MessageBurstStream
from skyledger.streaming.facts import (
    EventFactStream,
    FlightFactStream,
    LinkedFactsStream,
)
from skyledger.streaming.legs import LEG_STATUS, ConsolidationStream, LegStatusStream
from skyledger.streaming.route_performance import RoutePerformanceStream
from skyledger.streaming.runner import replay
from tests.helpers import (
    T1,
    T2,
    T3,
    collect_multiset,
    collect_by_key,
    feed,
    list_partition_files,
    frame,
    revisions,
    run_duckdb_sql,
    run_cases_in_parallel,
)


class SimulatedCrash(Exception):
    pass


def with_crash_on_second_write(warehouse):
    write_counter = count(1)

    def crash_on_second_write(spec, df):
        if next(write_counter) == 2:
            raise SimulatedCrash

    return replace(warehouse, before_publish=crash_on_second_write)


# Job name -> (job class, prerequisite tables, reference SQL for the expected final result).
JOBS = {
    "flight fact": (
        FlightFactStream,
        (gold.DIM_DATE, *FLIGHT_DIMENSIONS),
        streams_sql.LATEST_FLIGHT_FACTS,
    ),
    "leg status": (LegStatusStream, (), streams_sql.STREAM_OOOI_LEGS),
    "consolidation": (
        ConsolidationStream,
        (silver.AIRLINE, silver.AIRPORT),
        silver_sql.SILVER_FLIGHT_OPERATIONS,
    ),
    "route performance": (
        RoutePerformanceStream,
        (),
        streams_sql.STREAM_ROUTE_PERFORMANCE,
    ),
    "aircraft versions": (
        AircraftVersionStream,
        (silver.AIRLINE,),
        streams_sql.STREAM_AIRCRAFT_VERSIONS,
    ),
    "bus traffic": (BusTrafficStream, (), streams_sql.STREAM_EVENT_BUS_TRAFFIC),
    "message bursts": (MessageBurstStream, (), streams_sql.STREAM_MESSAGE_BURSTS),
}


@pytest.fixture(scope="module")
def disturbed_runs(request, spark, odd_inputs):
    def run_with_faults(name):
        job_class, prerequisites, _ = JOBS[name]
        warehouse, source = build_temp_warehouse(spark, odd_inputs, *prerequisites)
        job = job_class(warehouse)
        hash_bucket = F.pmod(F.hash("ingest_seq"), F.lit(3))
        first_batch = [
            source.feeds.read(table).filter(hash_bucket < 2) for table in job.feeds
        ]
        second_batch = [
            source.feeds.read(table).filter(hash_bucket > 0) for table in job.feeds
        ]

        job.apply("first", *first_batch)
        with suppress(SimulatedCrash):
            job_class(with_crash_on_second_write(warehouse)).apply(
                "second", *second_batch
            )
        for _ in range(2):
            job.apply("second", *second_batch)
        return job.read()

    return run_cases_in_parallel(request, run_with_faults)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_input_order_replays_and_crashes(
    odd_inputs, disturbed_runs, name
):
    columns, expected = run_duckdb_sql(odd_inputs, JOBS[name][-1])
    assert collect_multiset(disturbed_runs[name].result(), *columns) == expected


def test_stale_revision_does_not_change_values_or_surrogate_keys(
    spark, warehouse, star
):
    job = FlightFactStream(warehouse)
    job.apply(
        "0", revisions(spark, {"flight_id": "B", "delay_minutes": 2, "updated_ts": T2})
    )
    stale_revision = {"flight_id": "B", "delay_minutes": 1}
    job.apply(
        "1",
        revisions(spark, stale_revision, {"flight_id": "A"}, {"dq_valid_flag": None}),
    )
    assert collect_by_key(job.read(), "flight_id", "flight_key", "delay_minutes") == {
        "B": (1, 2),
        "A": (2, None),
    }
    assert warehouse.read(get_quarantine_spec(gold.FACT_FLIGHT_OPERATIONS)).count() == 1


def test_event_deduplication_keeps_first_valid_record(spark, warehouse, star):
    def make_message(message_id, size):
        payload = f'{{"event_timestamp": "1999-01-01 00:00:00", "message_size_bytes": "{size}"}}'
        return {"message_id": message_id, "payload": payload}

    # The unparseable size and the missing payload are synthetic test cases.
    first_batch = feed(
        spark,
        EVENTS,
        make_message("a", 1),
        make_message("a", 2),
        make_message("b", "big"),
        {"message_id": "c"},
    )
    job = EventFactStream(warehouse)
    for batch_id, batch_df in (
        ("0", first_batch),
        ("0", first_batch),
        ("1", feed(spark, EVENTS, make_message("a", 3), make_message("b", 4))),
    ):
        job.apply(batch_id, batch_df)
    assert collect_by_key(
        job.read(), "event_id", "event_key", "message_size_bytes"
    ) == {"a": (1, 1), "b": (2, 4)}
    assert warehouse.read(get_quarantine_spec(gold.FACT_FLIGHT_EVENTS)).count() == 2


def test_links_update_for_late_arriving_and_rescheduled_flights_despite_crash(
    spark, star
):
    airline_df = frame(spark, "airline_code string, airline_name string", ("AA", "A"))
    airports_df = frame(spark, "airport_code string", ("AAA",), ("BBB",))
    route_df = frame(spark, "route_id string", ("AAA-BBB",))
    master_data = {
        silver.AIRLINE: airline_df,
        gold.DIM_AIRLINE: airline_df,
        silver.AIRPORT: airports_df,
        gold.DIM_ROUTE: route_df,
    }
    for spec, df in master_data.items():
        upsert(star.table(spec), df, T1)
    flight_id = md5(b"AA:1:2024-03-01").hexdigest()
    job = LinkedFactsStream(star)
    common_fields = {"carrier_code": "AA", "flight_date": "20240301"}
    payload = json.dumps(
        {
            "event_timestamp": "2024-03-01 08:00:00",
            "flight_number": "1",
            **common_fields,
        }
    )
    archive_row = {
        "legacy_flight_id": "H",
        "origin_airport_code": "AAA",
        "destination_airport_code": "BBB",
        **common_fields,
    }
    empty_feeds = feed(spark, EVENTS), feed(spark, ARCHIVE)

    def apply_and_collect_links(*batch_dfs):
        job.apply("any", *batch_dfs)
        return collect_by_key(job.read(), "record_id", "flight_id")

    early_feeds = feed(spark, EVENTS, {"message_id": "E", "payload": payload}), feed(
        spark, ARCHIVE, archive_row
    )
    assert apply_and_collect_links(revisions(spark), *early_feeds) == {
        "E": None,
        "H": None,
    }
    assert apply_and_collect_links(
        revisions(spark, {"flight_id": flight_id}), *empty_feeds
    ) == {"E": flight_id, "H": flight_id}
    assert apply_and_collect_links(
        revisions(spark, {"flight_id": "twin"}), *empty_feeds
    ) == {"E": flight_id, "H": None}
    rescheduled_df = revisions(
        spark,
        {"flight_id": flight_id, "flight_date": date(2024, 3, 2), "updated_ts": T3},
    )

    def crash_before_relinking(spec, _):
        if spec.name == gold.FACT_FLIGHT_HISTORY.name:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        LinkedFactsStream(replace(star, before_publish=crash_before_relinking)).apply(
            "any", rescheduled_df, *empty_feeds
        )
    assert apply_and_collect_links(rescheduled_df, *empty_feeds) == {
        "E": flight_id,
        "H": "twin",
    }


def test_single_row_batch_rewrites_only_one_partition(spark, warehouse):
    leg = {
        "carrier_code": "AA",
        "flight_number": "1",
        "message_type": "OUT",
        "message_ts": "2024-03-01 08:00:00",
    }
    leg_rows = [{**leg, "flight_date": f"2024030{day}"} for day in range(1, 9)]
    aircraft_rows = [{"tail_number": f"N{number}"} for number in range(20)]
    for job, spec, feed_name, rows in [
        (LegStatusStream(warehouse), LEG_STATUS, MOVEMENTS, leg_rows),
        (AircraftVersionStream(warehouse), AIRCRAFT_HISTORY, REGISTRY, aircraft_rows),
    ]:
        job.apply("0", feed(spark, feed_name, *rows))
        files_before = list_partition_files(warehouse.table(spec))
        job.apply("1", feed(spark, feed_name, {**rows[0], "ingested_ts": T2}))
        files_after = list_partition_files(warehouse.table(spec))
        assert (
            len(files_before) >= 8
            and [
                files_before[partition] != files_after[partition]
                for partition in files_after
            ].count(True)
            == 1
        )


def test_replay_delivers_rows_exactly_once_in_order_with_aqe_enabled(
    spark, small_inputs
):
    class RecordingJob:
        feeds = (MOVEMENTS,)
        batches = {}

        def apply(self, batch_id, batch_df):
            assert (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            self.batches[batch_id] = batch_df.collect()

        def read(self):
            return self.batches

    feed_reader = FeedReader(spark, small_inputs)
    batches = list(
        replay(RecordingJob(), feed_reader, by_arrival=True, deliveries=4).values()
    )
    ingestion_times = [sorted(row.ingested_ts for row in rows) for rows in batches]
    assert len(batches) == 4
    assert all(
        earlier[-1] < later[0]
        for earlier, later in zip(ingestion_times, ingestion_times[1:])
    )
    assert sorted(map(str, sum(batches, []))) == sorted(
        map(str, feed_reader.read(MOVEMENTS).collect())
    )
