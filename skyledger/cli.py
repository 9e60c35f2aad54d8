"""The command line: `python -m skyledger <command>`, or `spark-submit skyledger/__main__.py <command>`."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import utc_now
from skyledger.model import gold
from skyledger.model.calendar import FISCAL_START_MONTH, LAST_DAY, Calendar
from skyledger.model.spec import Period
from skyledger.operators.quality import ValidationError
from skyledger.plans import run
from skyledger.plans.acceptance import check_constraints
from skyledger.plans.audit import DEFAULT_AUDIT_TABLE
from skyledger.plans.gold.flights import Match, load_flights_between_layers
from skyledger.plans.gold.history import purge_flights
from skyledger.plans.loads import compact_partitions
from skyledger.plans.reconcile import reconcile_layers
from skyledger.queries.catalog import QUERIES
from skyledger.session import build_session
from skyledger.sources.feeds import read_feed_stream
from skyledger.sources.names import run_catalog_query
from skyledger.sources.tables import REPLACED_MARKER
from skyledger.sources.warehouse import TABLES, Warehouse
from skyledger.streaming.aircraft import AircraftVersionStream
from skyledger.streaming.event_bus import BusTrafficStream, MessageBurstStream
from skyledger.streaming.facts import (
    EventFactStream,
    FlightFactStream,
    LinkedFactsStream,
)
from skyledger.streaming.legs import ConsolidationStream, LegStatusStream
from skyledger.streaming.route_performance import RoutePerformanceStream
from skyledger.streaming.runner import start_stream

STREAMS = {
    "flight-fact": FlightFactStream,
    "event-fact": EventFactStream,
    "linked-facts": LinkedFactsStream,
    "leg-status": LegStatusStream,
    "consolidation": ConsolidationStream,
    "route-performance": RoutePerformanceStream,
    "aircraft-versions": AircraftVersionStream,
    "bus-traffic": BusTrafficStream,
    "message-bursts": MessageBurstStream,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    try:
        return options.command(options) or 0
    except (ValidationError, FileNotFoundError) as refusal:
        print(refusal, file=sys.stderr)
        return 1


def _warehouse(options: argparse.Namespace, period: Period | None = None) -> Warehouse:
    return Warehouse.under(build_session(), options.warehouse, period)


def _create(options: argparse.Namespace) -> None:
    """Create the 26 tables; existing ones keep their rows unless --replace is given."""
    _warehouse(options, Period[options.period.upper()]).create_layers(options.replace)


def _load(options: argparse.Namespace) -> None:
    """Load Silver and Gold from the feeds. Repeat a failed run's --load-time to resume it."""
    print(f"Load time: {options.load_time.isoformat()}", flush=True)
    calendar = Calendar(
        last_day=options.calendar_until, fiscal_start_month=options.fiscal_start_month
    )
    statuses = run.bronze_to_gold(
        replace(_warehouse(options), calendar=calendar),
        options.input,
        options.load_time,
        audit_table=options.audit_table,
        ingested_since=options.since,
        ingested_before=options.before,
        waves=run.get_load_stages([TABLES[name] for name in options.tables]),
    )
    for status in statuses:
        print(f"{status.target_table}: {status.result}")


def _load_flights(options: argparse.Namespace) -> None:
    """Load the flight fact from one layer into another."""
    status = load_flights_between_layers(
        build_session(),
        options.source_layer,
        options.target_layer,
        options.load_time,
        audit_table=options.audit_table,
        match=Match(options.match),
        quarantine_invalid=options.quarantine_invalid,
    )
    print(
        f"{status.status}: {status.result.rows_affected} row(s) of {status.target_table} affected"
    )


def _check(options: argparse.Namespace) -> int:
    """Check stored tables against their declared nulls, lengths and keys; exit with 1 if any check fails."""
    warehouse, failed = _warehouse(options), 0
    for name in options.tables:
        for finding in (
            check_constraints(warehouse, TABLES[name])
            .filter(~F.col("passed"))
            .collect()
        ):
            print(
                f"FAIL {finding.table_name}: {finding.check_name} ({finding.failures})"
            )
            failed = 1
    return failed


def _purge(options: argparse.Namespace) -> None:
    """Age old flights out of the flight fact, and unlink the archive and event rows that point at them."""
    print(purge_flights(_warehouse(options), options.before))


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files of many loads, and list the folders that can then be expired."""
    for table in _warehouse(options).stored_tables():
        compact_partitions(table)
        print(f"{table.location}/{REPLACED_MARKER}")


def _reconcile(options: argparse.Namespace) -> None:
    """List the records on which the row-level facts disagree with Silver."""
    warehouse = _warehouse(options)
    _output_result(
        reconcile_layers(warehouse.spark, warehouse.silver, warehouse.gold), options
    )


def _sql(options: argparse.Namespace) -> None:
    """Run SQL that names the stored tables as silver.<table> and gold.<table>."""
    _output_result(run_catalog_query(_warehouse(options), options.statement), options)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in <landing>/<feed name>."""
    warehouse = _warehouse(options, Period[options.period.upper()])
    job = STREAMS[options.job](warehouse)
    streams = {
        name: read_feed_stream(
            warehouse.spark, name, f"{options.landing}/{name}", options.batch_bytes
        )
        for name in job.feeds
    }
    start_stream(job, streams, options.checkpoint, options.interval).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a query, and write its result to --output or show its first rows."""
    _output_result(QUERIES[options.name](build_session(), options.input), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.format(options.format).option("header", True).save(options.output)
    else:
        result.show(truncate=False)


def _queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="An aviation warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *locations: str) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(command=handler)
        for location in locations:
            added.add_argument(f"--{location}", required=True, metavar="FOLDER")
        return added

    create = command(_create, "warehouse")
    create.add_argument("--replace", action="store_true")

    load = command(_load, "input", "warehouse")
    load.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="read only rows that arrived from this UTC time on",
    )
    load.add_argument(
        "--before",
        type=datetime.fromisoformat,
        help="and only those that arrived before this one",
    )
    load.add_argument("--calendar-until", type=date.fromisoformat, default=LAST_DAY)
    load.add_argument(
        "--fiscal-start-month",
        type=int,
        choices=range(1, 13),
        default=FISCAL_START_MONTH,
    )

    load_flights = command(_load_flights, "source-layer", "target-layer")
    load_flights.add_argument(
        "--match", choices=[match.value for match in Match], default=Match.FLIGHT.value
    )
    load_flights.add_argument(
        "--quarantine-invalid",
        action="store_true",
        help="set invalid rows aside, do not fail",
    )

    check = command(_check, "warehouse")
    command(_compact, "warehouse")
    command(_purge, "warehouse").add_argument(
        "--before", type=date.fromisoformat, required=True
    )

    stream = command(_stream, "landing", "warehouse", "checkpoint")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="the most input that one batch takes"
    )

    query = command(_query, "input")
    query.add_argument("name", choices=QUERIES, metavar="name")
    command(_queries)

    sql = command(_sql, "warehouse")
    sql.add_argument("statement")

    for delivering in (query, sql, command(_reconcile, "warehouse")):
        delivering.add_argument(
            "--output", metavar="FOLDER", help="without it, the first rows are shown"
        )
        delivering.add_argument(
            "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
        )
    for creating in (create, stream):
        creating.add_argument(
            "--period",
            choices=["day", "month"],
            default="day",
            help="span of a partition",
        )
    for loading in (load, load_flights):
        loading.add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            default=utc_now(),
            help="UTC; by default now",
        )
        loading.add_argument("--audit-table", default=DEFAULT_AUDIT_TABLE)
    for selecting, default in (
        (load, TABLES),
        (check, [spec.name for spec in gold.TABLES]),
    ):
        selecting.add_argument(
            "--tables",
            nargs="+",
            choices=TABLES,
            default=list(default),
            metavar="TABLE",
        )
    return parser
