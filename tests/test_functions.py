from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from skyledger.functions import aviation, measures, temporal, text
from tests.helpers import collect_by_key, frame

# A valid UTC time that falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def apply_parser(spark, parser, cases: dict) -> dict:
    raw_df = frame(spark, "raw string", *[(value,) for value in cases])
    return collect_by_key(
        raw_df.withColumn("read", parser(F.col("raw"))), "raw", "read"
    )


# The malformed values in these cases are synthetic.
@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            text.clean_text,
            {" a  B ": "a  B", "  ": None, "": None, "\ta": "\ta", None: None},
        ),
        (aviation.normalize_tail, {" n-123ab ": "N123AB", "- n1 -": "N1", "--": None}),
        (
            text.parse_int,
            {"-007": -7, "2147483647": 2147483647}
            | dict.fromkeys(["2147483648", "+1", "1.0", "1\n"]),
        ),
        (
            lambda raw: text.parse_decimal(raw, 5, 2),
            {
                "1.005": Decimal("1.01"),
                "-0.005": Decimal("-0.01"),
                "999.995": None,
                "1e1": None,
                ".5": None,
            },
        ),
        (
            lambda raw: aviation.parse_coordinate(raw, aviation.MAX_LATITUDE),
            {"90": 90, "-90.0000004": -90, "90.000001": None, "abc": None},
        ),
        (
            lambda raw: text.map_domain(raw, {"Y": True, "N": False}),
            {"Y": True, "N": False, "?": None, None: None},
        ),
        (
            temporal.parse_date,
            dict.fromkeys(["2024-02-29", "20240229", "02/29/2024"], date(2024, 2, 29))
            | dict.fromkeys(
                [
                    "2023-02-29",
                    "2024-2-9",
                    "2024",
                    "29/02/2024",
                    "0000-01-01",
                    "2024-02-29 00:00:00",
                ]
            ),
        ),
        (
            temporal.parse_time,
            dict.fromkeys(
                ["2024-03-10 02:30:00", "2024-03-10T02:30:00Z", "03/10/2024 02:30"],
                DST_GAP_TIMESTAMP,
            )
            | dict.fromkeys(
                [
                    "2024-03-10 24:00:00",
                    "2024-03-10 02:30:60",
                    "2024-03-10T02:30:00",
                    "2024-03-10",
                ]
            ),
        ),
    ],
    ids=["text", "tail", "int", "decimal", "latitude", "domain", "date", "time"],
)
def test_parses_raw_strings_strictly(spark, rule, expected):
    assert apply_parser(spark, rule, expected) == expected


def test_identifiers(spark):
    ddl = "carrier_code string, flight_number string, flight_date date, origin_airport_code string, other string"
    legs_df = frame(
        spark,
        ddl,
        ("AA", "01", date(2024, 1, 2), "JFK", "LHR"),
        ("AA", None, date(2024, 1, 2), " ", None),
    )
    ids_df = legs_df.select(
        aviation.flight_id(), aviation.route_id(destination="other")
    )
    assert [tuple(row) for row in ids_df.collect()] == [
        (md5(b"AA:01:2024-01-02").hexdigest(), "JFK-LHR"),
        (md5(b"AA::2024-01-02").hexdigest(), None),
    ]
    codes_df = legs_df.select(
        aviation.preferred_code("origin_airport_code", "carrier_code")
    )
    assert [row[0] for row in codes_df.collect()] == ["JFK", "AA"]


def test_durations_truncate_minutes_and_round_hours_half_up(spark):
    start = datetime(2024, 3, 10, 1, 30)
    intervals_df = frame(
        spark,
        "seconds int, start timestamp_ntz, end timestamp_ntz",
        *[
            (seconds, start, start + timedelta(seconds=seconds))
            for seconds in (9000, 119, -119, 18, -18, 17)
        ],
    )
    durations = {
        "minutes": temporal.elapsed_minutes("start", "end"),
        "hours": temporal.elapsed_hours("start", "end"),
    }
    assert collect_by_key(
        intervals_df.withColumns(durations), "seconds", *durations
    ) == {
        9000: (150, Decimal("2.50")),
        119: (1, Decimal("0.03")),
        -119: (-1, Decimal("-0.03")),
        18: (0, Decimal("0.01")),
        -18: (0, Decimal("-0.01")),
        17: (0, 0),
    }


def test_timestamp_literals_are_normalized_to_utc(spark):
    aware_ts = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(
        temporal.start_of_hour(temporal.utc_timestamp_lit(aware_ts))
    ).first()[0] == datetime(2024, 3, 10, 2)


def test_calendar_and_fiscal_parts(spark):
    dates_df = frame(
        spark,
        "date date",
        (date(2021, 1, 1),),
        (date(2024, 3, 31),),
        (date(2024, 4, 1),),
    )
    parts_df = dates_df.withColumns(
        temporal.calendar_parts("date") | temporal.fiscal_period("date")
    )
    parts_df = parts_df.withColumn("key", temporal.date_key("date"))
    assert collect_by_key(parts_df, "key", "week", "fiscal_year", "fiscal_quarter") == {
        20210101: (53, 2020, 4),
        20240331: (13, 2023, 4),
        20240401: (14, 2024, 1),
    }
    with pytest.raises(ValueError, match="month 1 to 12"):
        temporal.fiscal_period("date", 13)


def test_fifteen_minute_and_null_delays_count_as_on_time(spark):
    rows = [(-5, False), (15, False), (16, False), (None, True)]
    flights_df = frame(spark, "delay_minutes int, cancelled_flag boolean", *rows)
    metrics = (
        flights_df.agg(*measures.sum_flight_measures())
        .withColumns(measures.punctuality_metrics())
        .first()
    )
    assert (metrics.flight_count, metrics.delay_count, metrics.cancel_count) == (
        4,
        1,
        1,
    )
    assert (metrics.avg_delay_minutes, metrics.otp_percentage) == (Decimal("8.67"), 75)
    assert (
        flights_df.agg(measures.otp_percentage(cancelled_is_late=True)).first()[0] == 50
    )


def test_ratios_round_half_up(spark):
    ratios = [
        measures.ratio(F.lit(numerator), F.lit(denominator))
        for numerator, denominator in ((201, 200), (-201, 200), (1, 0))
    ]
    assert tuple(spark.range(1).select(*ratios).first()) == (
        Decimal("1.01"),
        Decimal("-1.01"),
        None,
    )


def test_concat_sources_sorts_and_deduplicates(spark):
    sources_df = frame(
        spark,
        "id int, source_system string",
        (1, "b,a"),
        (1, "a,, c"),
        (1, None),
        (2, ""),
        (3, None),
    )
    merged_df = sources_df.groupBy("id").agg(measures.concat_sources().alias("sources"))
    assert collect_by_key(merged_df, "id", "sources") == {1: " c,a,b", 2: None, 3: None}
