"""Test that loads avoid unnecessary shuffles. All rows are synthetic and padded to make shuffle volume measurable."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.model import gold, silver
from skyledger.operators import sizing
from skyledger.plans.gold.events import append_events, relink_late_events
from skyledger.plans.gold.flights import load_flight_fact
from skyledger.plans.gold.history import load_history_fact
from skyledger.plans.gold.utilization import aircraft_days
from skyledger.plans.loads import upsert, upsert_changed
from skyledger.plans.result import LoadResult
from skyledger.plans.silver.flights import get_latest_unscheduled_flights
from skyledger.plans.silver.stored import StoredSilverLayer
from skyledger.session import write_scratch_table
from skyledger.sources.feeds import EVENTS, FLIGHT_REVISIONS, FeedReader
from skyledger.streaming.facts import EventFactStream, FlightFactStream
from skyledger.streaming.runner import replay
from tests.helpers import (
    T1,
    T2,
    collect_multiset,
    list_partition_files,
    revisions,
    settings,
)

ROW_COUNT = 2000
PADDING_BYTES = 2048
# Bytes written by shuffling all padded rows once.
FULL_SHUFFLE_BYTES = ROW_COUNT * PADDING_BYTES


@pytest.fixture(autouse=True)
def large_data(spark, monkeypatch):
    """Lower the size thresholds so that small test inputs take the large-data code paths."""
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 4000)
    monkeypatch.setattr(sizing, "FEW_ROWS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def measure_shuffle_bytes(spark, job):
    """Run a job and return its result and the total size in bytes of the shuffle files it wrote."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before, result = list_shuffle_files(), job()
    return result, sum(
        spark._jvm.java.io.File(str(path)).length()
        for path in list_shuffle_files() - files_before
    )


def incompressible_padding():
    """Return a string column that is unique per `id` and that shuffle compression cannot shrink."""
    return F.expr(
        f"array_join(transform(sequence(1, {PADDING_BYTES // 128}), n -> sha2(concat(id, ':', n), 512)), '')"
    )


def flight_rows(spark, ids, **columns):
    """Generate a valid flight revision per ID, alternating between two dates, and write them to a scratch table."""
    default_columns = {
        "ingest_seq": F.col("id"),
        "flight_id": F.format_string("F%04d", "id"),
        "flight_date": F.expr("date_add(DATE '2024-03-01', int(id % 2))"),
        "source_system": incompressible_padding(),
    }
    template = revisions(spark, {})
    template_columns = [
        F.lit(value).cast(dtype).alias(name)
        for (name, dtype), value in zip(template.dtypes, template.first())
    ]
    df = spark.range(ids.start, ids.stop, ids.step, 2).select("id", *template_columns)
    return write_scratch_table(df.withColumns(default_columns | columns).drop("id"))


def generate_message_rows(spark, ids):
    """Generate a message per ID. IDs from `ROW_COUNT` onward amend the first messages and move them to a later date."""
    event_timestamp = F.format_string(
        "2024-03-0%dT08:00:00Z", F.expr(f"1 + id div {ROW_COUNT // 2}")
    )
    return spark.range(ids.start, ids.stop, ids.step, 2).select(
        F.col("id").alias("ingest_seq"),
        F.format_string("M%04d", F.col("id") % ROW_COUNT).alias("message_id"),
        F.lit("key").alias("message_key"),
        F.to_json(
            F.struct(
                event_timestamp.alias("event_timestamp"),
                F.col("id").alias("message_size_bytes"),
            )
        ).alias("payload"),
        incompressible_padding().alias("source_system"),
        F.expr("TIMESTAMP_NTZ '2024-04-01 00:00:00'").alias("ingested_ts"),
    )


@pytest.mark.parametrize("limit", [0, 250, 4000, 1 << 20])
def test_key_filters_are_exact_at_any_broadcast_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", limit)
    table = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key")
    batch = spark.range(300).selectExpr("int(nullif(id % 250, 0)) AS key")
    expected_matches = Counter({(key,): 2 for key in range(1, 250)})
    assert (
        collect_multiset(sizing.filter_by_keys(table, batch, ["key"]))
        == expected_matches
    )
    assert (
        collect_multiset(sizing.exclude_by_keys(table, batch, ["key"]))
        == collect_multiset(table) - expected_matches
    )


def test_upsert_too_large_to_broadcast_does_not_shuffle_unchanged_rows(
    spark, warehouse
):
    table = warehouse.table(silver.FLIGHT_OPERATIONS)
    upsert(table, flight_rows(spark, range(ROW_COUNT)), T1)
    batch = flight_rows(
        spark, range(ROW_COUNT - 100, ROW_COUNT + 50), delay_minutes=F.lit(7)
    )
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: upsert_changed(table, batch, T2)
    )
    assert result == LoadResult(rows_inserted=50, rows_updated=100)
    assert collect_multiset(table.read(), "delay_minutes", "created_ts") == {
        (None, T1): ROW_COUNT - 100,
        (7, T1): 100,
        (7, T2): 50,
    }
    assert shuffle_bytes < FULL_SHUFFLE_BYTES / 2


def test_replay_delivers_all_rows_without_shuffling_the_feed(spark, tmp_path):
    flight_rows(spark, range(ROW_COUNT)).write.parquet(
        str(tmp_path / f"{FLIGHT_REVISIONS}.parquet")
    )
    batches = []
    job = SimpleNamespace(
        feeds=(FLIGHT_REVISIONS,),
        apply=lambda _, df: batches.append(collect_multiset(df, "ingest_seq")),
        read=lambda: None,
    )
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: replay(job, FeedReader(spark, str(tmp_path)))
    )
    assert len(batches) == 3
    assert [seq for batch in batches for (seq,) in sorted(batch.elements())] == list(
        range(ROW_COUNT)
    )
    assert shuffle_bytes < FULL_SHUFFLE_BYTES / 10


def test_batch_of_mostly_new_flights_is_shuffled_once(spark, star):
    job = FlightFactStream(star)
    job.apply("first", flight_rows(spark, range(100)))
    batch = flight_rows(
        spark,
        range(ROW_COUNT + 50),
        flight_id=F.format_string("F%04d", F.col("id") % ROW_COUNT),
    )
    _, shuffle_bytes = measure_shuffle_bytes(spark, lambda: job.apply("second", batch))
    actual = collect_multiset(
        star.read(gold.FACT_FLIGHT_OPERATIONS), "flight_id", "source_seq"
    )
    assert actual == {
        (f"F{seq % ROW_COUNT:04}", seq): 1 for seq in range(50, ROW_COUNT + 50)
    }
    assert shuffle_bytes < 1.5 * FULL_SHUFFLE_BYTES


def test_relinking_shuffles_only_events_with_unresolved_flight_ids(spark, star):
    pending_flight_id = F.when(F.col("id") < 150, F.format_string("F%04d", "id"))
    events = flight_rows(
        spark, range(ROW_COUNT), flight_id=pending_flight_id
    ).selectExpr(
        "string(ingest_seq) AS event_id",
        "created_ts AS event_timestamp",
        "'' AS event_type_code",
        "*",
    )
    append_events(star, events, T1)
    load_flight_fact(star, flight_rows(spark, range(100)), T2)
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: relink_late_events(star)
    )
    fact_df = star.read(gold.FACT_FLIGHT_EVENTS)
    link_columns = ("flight_id", "flight_key")
    assert result == LoadResult(rows_updated=100)
    assert collect_multiset(
        fact_df.filter(F.isnotnull("flight_key")), *link_columns
    ) == collect_multiset(star.read(gold.FACT_FLIGHT_OPERATIONS), *link_columns)
    assert collect_multiset(fact_df, "event_key", "dw_updated_ts") == {
        (key + 1, T1): 1 for key in range(ROW_COUNT)
    }
    assert shuffle_bytes < FULL_SHUFFLE_BYTES / 2


def test_unique_flights_are_shuffled_only_for_surrogate_key_assignment(spark, star):
    flights = flight_rows(spark, range(ROW_COUNT))
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: load_flight_fact(star, flights, T1)
    )
    keys_in_date_and_id_order = enumerate(
        [*range(0, ROW_COUNT, 2), *range(1, ROW_COUNT, 2)], start=1
    )
    assert collect_multiset(
        star.read(gold.FACT_FLIGHT_OPERATIONS), "flight_key", "source_seq"
    ) == Counter(keys_in_date_and_id_order)
    assert shuffle_bytes < 1.5 * FULL_SHUFFLE_BYTES


def test_archive_records_are_inserted_once_for_dates_with_and_without_flights(
    spark, star
):
    load_flight_fact(star, flight_rows(spark, range(1)), T1)
    records = flight_rows(spark, range(20)).withColumnRenamed("flight_id", "history_id")
    assert load_history_fact(star, records, T1) == LoadResult(rows_inserted=20)
    assert collect_multiset(star.read(gold.FACT_FLIGHT_HISTORY), "date_key") == {
        (20240301,): 10,
        (20240302,): 10,
    }


def test_aircraft_days_does_not_shuffle_flight_ids(spark, warehouse):
    # Two one-hour flights depart every two hours.
    departure = F.expr(
        "timestampadd(HOUR, int(id - id % 2), TIMESTAMP_NTZ '2024-03-01 00:00:00')"
    )
    time_columns = {
        "actual_departure_ts": departure,
        "actual_arrival_ts": departure + F.expr("INTERVAL 1 HOUR"),
    }
    id_columns = {
        "flight_id": incompressible_padding(),
        "tail_number": F.lit("N1"),
        "source_system": F.lit("test"),
    }
    flights = flight_rows(
        spark,
        range(80 * 24),
        flight_date=departure.cast("date"),
        **time_columns,
        **id_columns,
    )
    work_orders = warehouse.read(silver.AIRCRAFT_MAINTENANCE)
    daily_totals, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_multiset(
            aircraft_days(flights, work_orders), "flight_count", "ground_hours"
        ),
    )
    assert daily_totals == {(24, 11): 80}
    assert shuffle_bytes < FULL_SHUFFLE_BYTES / 4


def test_silver_load_shuffles_only_duplicate_and_fragmented_rows(
    spark, warehouse, tmp_path
):
    generate_message_rows(spark, range(ROW_COUNT + 50)).write.parquet(
        str(tmp_path / f"{EVENTS}.parquet")
    )
    source = StoredSilverLayer(warehouse, str(tmp_path))
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: source.store(warehouse, silver.FLIGHT_EVENTS, T1)
    )
    actual = collect_multiset(
        warehouse.read(silver.FLIGHT_EVENTS), "event_id", "message_size_bytes"
    )
    assert actual == {
        (f"M{seq % ROW_COUNT:04}", seq): 1 for seq in range(50, ROW_COUNT + 50)
    }
    assert shuffle_bytes < FULL_SHUFFLE_BYTES / 4


def test_fragmented_input_is_compacted_to_one_file_per_date_partition(spark, warehouse):
    fragmented = write_scratch_table(
        flight_rows(spark, range(ROW_COUNT)).repartitionByRange(50, "ingest_seq")
    )
    table = warehouse.table(silver.FLIGHT_OPERATIONS)
    upsert(
        table,
        get_latest_unscheduled_flights(
            fragmented, scheduled=flight_rows(spark, range(20))
        ),
        T1,
    )
    assert collect_multiset(table.read(), "flight_id") == {
        (f"F{seq:04}",): 1 for seq in range(20, ROW_COUNT)
    }
    assert list(map(len, list_partition_files(table).values())) == [1, 1]


def test_batch_of_mostly_new_messages_is_deduplicated_without_extra_shuffle(
    spark, star
):
    job = EventFactStream(star)
    job.apply(
        "first", generate_message_rows(spark, range(ROW_COUNT + 50, ROW_COUNT + 150))
    )
    _, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: job.apply(
            "second", generate_message_rows(spark, range(ROW_COUNT + 50))
        ),
    )
    first_seen_seqs = [
        *range(50),
        *range(ROW_COUNT + 50, ROW_COUNT + 150),
        *range(150, ROW_COUNT),
    ]
    assert collect_multiset(job.read(), "event_id", "message_size_bytes") == {
        (f"M{seq % ROW_COUNT:04}", seq): 1 for seq in first_seen_seqs
    }
    assert shuffle_bytes < 1.5 * FULL_SHUFFLE_BYTES
