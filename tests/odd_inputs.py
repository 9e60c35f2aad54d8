"""Generate small input tables of edge-case rows. All values, including the malformed ones, are synthetic.

Codes and timestamps have low cardinality, so ID collisions, adjacent intervals and ties are common. Sampling
is skewed toward the first value in each list, which makes it a hot key.
"""

from __future__ import annotations

import hashlib
import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.sources import feeds

CARRIERS = ["AA", "BB", "CC", "DDD", "EE"]
ICAO_CODES = ["AAA", "BBB", "BBB", "DDD", "AA"]
AIRPORTS = ["HUB", "ABC", "DEF", "GHI", "JKL", "MNO", "PQR", "STU"]
TAILS = ["TBA", "N1", "N2", "N3", "UNKNOWN", "N5", "N6"]
PRODUCTS = ["FEED", "API", "MAP"]
EVENT_TYPES = ["POSITION", "GATE", "RETIMED"]
DAYS = [
    date(2024, 3, 10),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 15),
    date(2024, 3, 31),
    date(2024, 4, 1),
]
SAMPLE_STRINGS = [
    "plain",
    "Plain",
    "Zoë",
    "Zoë",
    'a, "b"',
    "\ttab",
    "\U0001f6eb",
    "～",
    "x" * 300,
    "",
    None,
]

INVALID_DATES = [
    "2023-02-29",
    "2024-3-1",
    "13/01/2024",
    "2024-03-01 00:00:00",
    "2024-03-01\n",
    "0000-01-01",
    "soon",
]
INVALID_TIMESTAMPS = [
    "2024-03-10 24:00:00",
    "2024-03-10 10:00:60",
    "2024-03-10T10:00:00",
    "2024-03-10",
    "02/30/2024 10:00",
]
EDGE_CASE_INTS = [
    "2147483648",
    "-2147483648",
    "+5",
    "007",
    "-0",
    "1.0",
    "1e2",
    "٣",
    "5\t",
    "-",
]
EDGE_CASE_DECIMALS = [
    "999.995",
    "999.994",
    "-0.005",
    "1.005",
    ".5",
    "5.",
    "1e1",
    "NaN",
    "12,5",
    "1" * 45,
    "0." + "3" * 45,
]
INVALID_PAYLOADS = [
    "[]",
    "null",
    "12",
    "",
    "[{}]",
    "{'event_timestamp': '2024-03-10 10:00:00'}",
    None,
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, choices: Sequence):
        return choices[0] if self.chance(0.3) else self.random.choice(choices)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.chance(null_probability) else value

    def raw(self, value, edge_cases: Sequence[str] = ()) -> str | None:
        if edge_cases and self.chance(0.04):
            return self.random.choice(edge_cases)
        if value is None or self.chance(0.04):
            return self.random.choice([None, "", "  "])
        return self.random.choice(["{}", "{}", " {}  "]).format(value)

    def code(self, choices: Sequence[str], strangers: float = 0.03) -> str | None:
        value = "ZZZ" if self.chance(strangers) else self.pick(choices)
        return self.raw(value.lower() if self.chance(0.2) else value)

    def word(self) -> str | None:
        return self.raw(self.pick(SAMPLE_STRINGS))

    def tail(self) -> str | None:
        value = self.code(TAILS)
        return self.pick(
            [value, value, value and f"{value[:2]}-{value[2:]}", value and f"- {value}"]
        )

    def identity(self, cardinality: int) -> str | None:
        return self.raw(self.pick(["K", "K", "k"]) + str(self.pick(range(cardinality))))

    def time(self, day: date | None = None) -> datetime:
        midnight = datetime.combine(day or self.pick(DAYS), datetime.min.time())
        return midnight + timedelta(minutes=15 * self.random.choice([0, 0, *range(96)]))

    def later(self, start: datetime) -> datetime:
        return start + timedelta(
            minutes=self.random.choice([45, 45, 60, 15, 30, 0, -15, 0.3, 180, 1440])
        )

    def raw_date(self, day: date) -> str | None:
        return self.raw(
            day.strftime(self.pick(["%Y-%m-%d", "%Y%m%d", "%m/%d/%Y"])), INVALID_DATES
        )

    def raw_time(self, timestamp: datetime) -> str | None:
        timestamp_format = self.pick(
            ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%m/%d/%Y %H:%M"]
        )
        return self.raw(timestamp.strftime(timestamp_format), INVALID_TIMESTAMPS)

    def raw_int(self) -> str | None:
        return self.raw(self.pick([16, 15, 0, -3, 40]), EDGE_CASE_INTS)

    def raw_decimal(self) -> str | None:
        return self.raw(
            self.pick(["1.5", "77.125", "-0.50", "90", "90.0000005", "100.01", "0"]),
            EDGE_CASE_DECIMALS,
        )

    def status(self) -> str | None:
        return self.code(["ACTIVE", "INACTIVE"])

    def flight_number(self) -> str:
        return self.pick(["1", "01", *map(str, range(2, 25))])

    def leg(self) -> dict:
        return {
            "carrier_code": self.code(CARRIERS),
            "flight_number": self.raw(self.flight_number()),
            "flight_date": self.raw_date(self.pick(DAYS)),
        }

    def ends(self) -> dict:
        return {
            "origin_airport_code": self.code(AIRPORTS),
            "destination_airport_code": self.code(AIRPORTS[::-1]),
        }

    def words(self, column_names: str) -> dict:
        return {name: self.word() for name in column_names.split()}

    def master(self) -> dict:
        carrier_index = self.random.randrange(len(CARRIERS))
        rows = {
            "airline": {
                **self.words("airline_name country"),
                "iata_code": (
                    None
                    if CARRIERS[carrier_index] == "DDD"
                    else CARRIERS[carrier_index]
                ),
                "icao_code": self.raw(ICAO_CODES[carrier_index]),
                "alliance": self.raw(self.pick(["North", "South"])),
                "carrier_type_code": self.code("PCH"),
                "operating_status": self.status(),
            },
            "airport": {
                **self.words("airport_name city country region timezone"),
                "iata_code": self.code(AIRPORTS, strangers=0),
                "icao_code": self.code(["KAAA", "A-B"], strangers=0),
                "lat": self.raw_decimal() if self.chance(0.3) else "-89.9999995",
                "lon": self.raw_decimal(),
            },
            "route": {
                **self.ends(),
                **self.words("region route_type"),
                "distance_miles": self.raw_decimal(),
                "dom_intl_flag": self.code("DI"),
            },
            "event_type": {
                **self.words("event_type_name event_category description"),
                "event_type_code": self.code(EVENT_TYPES, strangers=0),
                "status": self.status(),
            },
            "data_product": {
                **self.words("product_name domain delivery_type description"),
                "product_code": self.code(PRODUCTS, strangers=0),
                "status": self.status(),
            },
            "holiday_date": self.pick(
                [date(2024, 3, 1), date(1989, 1, 1), date(2024, 3, 10)]
            ),
        }
        return {feed: row for feed, row in rows.items() if self.chance(0.4)}

    def registration(self) -> dict:
        return {
            **self.words("serial_number registry_country"),
            "tail_number": self.tail(),
            "aircraft_type": self.raw(self.pick(["Jet", "Jet", "jet"])),
            "manufacturer": "Maker",
            "delivery_dt": self.raw_date(self.pick(DAYS)),
            "retirement_dt": self.maybe(self.raw_date(date(2040, 1, 1)), 0.9),
            "operator_code": self.code(["AA", "AAA", "AA", "BBB", "DDD"]),
        }

    def scheduled_leg(self) -> dict:
        departure = self.time()
        return {
            **self.leg(),
            **self.ends(),
            "schedule_id": self.identity(50),
            "tail_number": self.maybe(self.tail(), 0.6),
            "scheduled_departure": self.raw_time(departure),
            "scheduled_arrival": self.raw_time(self.later(departure)),
            "distance_miles": self.raw_decimal(),
            "status": self.code(["SCHEDULED", "CANCELLED", "DIVERTED"]),
        }

    def movement(self) -> dict:
        timestamp = (
            datetime(1950, 1, 1) if self.chance(0.02) else self.later(self.time())
        )
        return {
            **self.leg(),
            "message_type": self.code(["OUT", "OFF", "ON", "IN"]),
            "message_ts": self.raw_time(timestamp),
        }

    def track(self) -> dict:
        return {
            **{name: self.maybe(value, 0.3) for name, value in self.leg().items()},
            "provider": self.code(["FLIGHTAWARE", "FR24"]) or "",
            "callsign": self.raw(
                self.pick(["aaa{}", "BBB{}", "DDD{}", "AAA{}X", "AAA"]).format(
                    self.flight_number()
                )
            ),
            "tail_number": self.tail(),
            "actual_departure": self.maybe(self.raw_time(self.later(self.time()))),
            "actual_arrival": self.maybe(self.raw_time(self.time()), 0.3),
            "taxi_out_minutes": self.raw_int(),
            "taxi_in_minutes": self.raw_int(),
        }

    def message(self) -> dict:
        fields = {
            **self.leg(),
            **self.words("producer_system consumer_system"),
            "event_timestamp": self.raw_time(self.time()),
            "event_type_code": self.code(EVENT_TYPES),
            "message_size_bytes": self.pick(
                [512, 512, self.raw_int(), self.pick([1, 2**40, 1.5])]
            ),
            "event_count": self.pick([None, 3, self.raw_int()]),
            "extra": {"event_count": [9, {"nested": "}"}]},
        }
        if self.chance(0.1):
            fields["flight_number"] = 1
        payload = json.dumps(
            dict(
                self.random.sample(list(fields.items()), len(fields) - self.chance(0.1))
            )
        )
        if self.chance(0.08):
            malformed_payloads = [
                payload[:-1],
                payload[:40],
                f"{payload} x",
                f"{payload},{payload}",
                f"[{payload}]",
            ]
            payload = self.random.choice(
                [*INVALID_PAYLOADS, *malformed_payloads, f" {payload}\n"]
            )
        return {
            "message_id": self.identity(400),
            "message_key": self.identity(6),
            "payload": payload,
        }

    def work_order(self) -> dict:
        open_ts = self.time()
        return {
            "work_order_id": self.identity(150),
            "tail_number": self.tail(),
            "wo_type_cd": self.code(["LINE", "HEAVY"]),
            "open_ts": self.raw_time(open_ts),
            "close_ts": self.raw_time(
                self.later(self.pick([open_ts, self.later(open_ts)]))
            ),
            "station_code": self.code(AIRPORTS),
        }

    def work_line(self) -> dict:
        return {
            **self.words("material_code discrepancy_code"),
            "work_order_id": self.identity(150),
            "line_type": self.code(["LABOR", "MATERIAL", "DISCREPANCY"]) or "",
            "technician_id": self.identity(3),
            "labor_hours": self.raw_decimal(),
            "quantity": self.raw_int(),
        }

    def customer(self) -> dict:
        attributes = self.words("customer_name customer_type country segment")
        return {
            **attributes,
            "sfdc_account_id": self.identity(12),
            "status": self.status(),
        }

    def subscription(self) -> dict:
        start = date(2022, 1, 31) + timedelta(
            days=self.random.choice([0, 1, 28, 29, 74, 75, 365, 366, 410, 700])
        )
        end = start + timedelta(days=self.random.choice([0, 27, 28, 29, 365, -1]))
        return {
            "subscription_id": self.identity(150),
            "customer_id": self.identity(14),
            "product_code": self.code(PRODUCTS),
            "start_date": self.raw_date(start),
            "end_date": self.maybe(
                self.raw_date(date.max if self.chance(0.03) else end)
            ),
            "tier": self.code(["GOLD", "BASIC"]),
            "status": self.status(),
        }

    def archived_flight(self) -> dict:
        return {
            **self.ends(),
            "legacy_flight_id": self.identity(400),
            "carrier_code": self.code(CARRIERS),
            "flight_date": self.raw_date(
                self.pick(
                    [*DAYS, date(1999, 12, 31), date(2000, 1, 1), date(2022, 5, 25)]
                )
            ),
            "delay_minutes": self.raw_int(),
            "cancelled": self.code(
                ["N", "0", "FALSE", "N", "N", "N", "Y", "1", "TRUE"]
            ),
            "load_factor": self.raw_decimal(),
            "data_source": self.word(),
        }

    def schedule_id(self) -> str:
        return (
            self.pick(["S", ""])
            if self.chance(0.1)
            else f"S{self.random.randrange(400)}"
        )

    def revision(self) -> dict:
        carrier = self.pick([*CARRIERS, "aa"])
        flight_number = self.flight_number()
        day = self.pick(DAYS)
        origin = self.pick([*AIRPORTS, ""])
        destination = self.pick(AIRPORTS[::-1])
        departure = self.time(day) + timedelta(
            microseconds=self.pick([0, 0, 0, 0, 1, 999_999])
        )
        return {
            "flight_id": hashlib.md5(
                f"{carrier}:{flight_number}:{day}".encode()
            ).hexdigest(),
            "schedule_id": self.maybe(self.schedule_id(), 0.4),
            "carrier_code": carrier,
            "flight_number": flight_number,
            "tail_number": self.maybe(self.pick([*TAILS, "", "n1"])),
            "origin_airport_code": origin,
            "destination_airport_code": destination,
            "route_id": self.maybe(f"{origin}-{destination}"),
            "flight_date": self.pick(DAYS) if self.chance(0.05) else day,
            "scheduled_departure_ts": self.maybe(
                datetime.combine(day, datetime.min.time()), 0.3
            ),
            "actual_departure_ts": self.maybe(departure),
            "scheduled_arrival_ts": self.maybe(self.time(day)),
            "actual_arrival_ts": self.maybe(
                self.later(departure.replace(microsecond=0))
            ),
            "delay_minutes": self.maybe(self.pick([16, 15, -3, 40, 41, 2000])),
            "taxi_out_minutes": self.maybe(self.pick([10, 11, -1])),
            "taxi_in_minutes": self.maybe(self.pick([5, 6])),
            "flight_distance_miles": self.maybe(
                Decimal(self.pick(["500.25", "0.00", "99999999.99"]))
            ),
            "block_hours": self.maybe(
                Decimal(self.pick(["0.75", "1.01", "-2.50", "0.00", "9999.99"]))
            ),
            "cancelled_flag": self.chance(0.1),
            "diverted_flag": self.chance(0.05),
            "source_system": self.pick(
                ["OOOOI,SCHEDULE", "SCHEDULE, FR24", ",,a", "", None, "\U0001f6eb,～"]
            ),
            "dq_valid_flag": self.maybe(self.chance(0.93), 0.03),
            "created_ts": datetime(2024, 1, 1),
            "updated_ts": (
                datetime(2024, 4, 8)
                if self.chance(0.002)
                else datetime(2024, 3, self.pick([14, 15, 16]))
            ),
        }

    def rows(self, row_factory: Callable[[], dict], count: int) -> list[dict]:
        ingest_seqs = self.random.sample(range(10 * count), count)
        rows = [
            {
                "ingest_seq": ingest_seq,
                "ingested_ts": self.time(),
                "source_system": self.word() or "",
                **row_factory(),
            }
            for ingest_seq in ingest_seqs
        ]
        rows += [row for row in rows if self.chance(0.05)] + rows[:1] * (count // 4)
        self.random.shuffle(rows)
        return rows


def write_edge_case_inputs(
    output_dir: Path, schema_dir: Path, seed: int = 1, size: int = 100
) -> None:
    """Write all twelve input tables using the Parquet schemas in `schema_dir`. A size of 0 writes empty tables."""
    generator = _RowGenerator(seed)
    table_specs = {
        feeds.REFERENCE_DATA: (generator.master, 3),
        feeds.REGISTRY: (generator.registration, 0.6),
        feeds.SCHEDULE: (generator.scheduled_leg, 3),
        feeds.MOVEMENTS: (generator.movement, 6),
        feeds.TRACKING: (generator.track, 6),
        feeds.EVENTS: (generator.message, 8),
        feeds.WORK_ORDERS: (generator.work_order, 3),
        feeds.WORK_LINES: (generator.work_line, 8),
        feeds.CUSTOMERS: (generator.customer, 0.8),
        feeds.SUBSCRIPTIONS: (generator.subscription, 3),
        feeds.ARCHIVE: (generator.archived_flight, 8),
        feeds.FLIGHT_REVISIONS: (generator.revision, 9),
    }
    for name, (row_factory, scale) in table_specs.items():
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(
                generator.rows(row_factory, int(size * scale)), schema
            ),
            output_dir / f"{name}.parquet",
        )
