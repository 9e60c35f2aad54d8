"""Map Silver tables to the jobs that build them, and provide read and write access to the layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import utc_timestamp_lit
from skyledger.model import silver
from skyledger.model.spec import TableSpec
from skyledger.operators.quality import filter_valid
from skyledger.plans.loads import upsert
from skyledger.plans.quarantine import quarantine_rejects
from skyledger.plans.result import LoadResult
from skyledger.plans.silver import masters
from skyledger.plans.silver.events import slv_flight_events
from skyledger.plans.silver.flights import (
    current_flights,
    read_schedule,
    slv_flight_operations,
    validate_flight_codes,
)
from skyledger.plans.silver.history import slv_flight_history
from skyledger.plans.silver.maintenance import (
    read_work_orders,
    slv_aircraft_maintenance,
)
from skyledger.plans.silver.reading import ConsolidatedFeed, TypedFeed
from skyledger.plans.silver.subscriptions import slv_subscription
from skyledger.session import run_in_parallel, materialize
from skyledger.sources import feeds
from skyledger.sources.feeds import FeedReader
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

SilverRows = TypedFeed | ConsolidatedFeed


@dataclass(frozen=True)
class SilverJob:
    """A build function and its inputs: the raw `feeds`, followed by the Silver `parents` it validates against."""

    build: Callable[..., SilverRows]
    feeds: tuple[str, ...]
    parents: tuple[TableSpec, ...] = ()


_AIRLINE_AND_AIRPORT_SPECS = (silver.AIRLINE, silver.AIRPORT)

JOBS = {
    silver.AIRLINE: SilverJob(masters.slv_airline, (feeds.REFERENCE_DATA,)),
    silver.AIRPORT: SilverJob(masters.slv_airport, (feeds.REFERENCE_DATA,)),
    silver.ROUTE: SilverJob(
        masters.slv_route, (feeds.REFERENCE_DATA,), (silver.AIRPORT,)
    ),
    silver.EVENT_TYPE: SilverJob(masters.slv_event_type, (feeds.REFERENCE_DATA,)),
    silver.DATA_PRODUCT: SilverJob(masters.slv_data_product, (feeds.REFERENCE_DATA,)),
    silver.CUSTOMER: SilverJob(masters.slv_customer, (feeds.CUSTOMERS,)),
    silver.AIRCRAFT: SilverJob(
        masters.slv_aircraft, (feeds.REGISTRY,), (silver.AIRLINE,)
    ),
    silver.FLIGHT_OPERATIONS: SilverJob(
        slv_flight_operations,
        (feeds.SCHEDULE, feeds.MOVEMENTS, feeds.TRACKING),
        _AIRLINE_AND_AIRPORT_SPECS,
    ),
    silver.FLIGHT_EVENTS: SilverJob(slv_flight_events, (feeds.EVENTS,)),
    silver.AIRCRAFT_MAINTENANCE: SilverJob(
        slv_aircraft_maintenance, (feeds.WORK_ORDERS, feeds.WORK_LINES)
    ),
    silver.SUBSCRIPTION: SilverJob(
        slv_subscription, (feeds.SUBSCRIPTIONS,), (silver.CUSTOMER, silver.DATA_PRODUCT)
    ),
    silver.FLIGHT_HISTORY: SilverJob(
        slv_flight_history, (feeds.ARCHIVE,), _AIRLINE_AND_AIRPORT_SPECS
    ),
}


class SilverLayer:
    """Silver tables derived from the feeds on demand, for jobs and reports that do not need a persisted copy.

    `flights` reads the pre-consolidated flight feed. `since` and `before` limit the ingestion time window;
    by default, all rows are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_location: str,
        since: datetime | None = None,
        before: datetime | None = None,
    ):
        self.feeds = FeedReader(spark, input_location, since, before)
        self._derived: dict[TableSpec, DataFrame] = {}

    def build(
        self, spec: TableSpec, ingested_before: datetime | None = None
    ) -> SilverRows:
        """Run a table's job. `ingested_before` filters the table's own feeds, not those of its parents."""
        job = JOBS[spec]
        raw_dfs = map(self.feeds.read, job.feeds)
        if ingested_before is not None:
            raw_dfs = [
                df.filter(F.col("ingested_ts") < utc_timestamp_lit(ingested_before))
                for df in raw_dfs
            ]
        return job.build(*raw_dfs, *map(self.records, job.parents))

    def records(self, spec: TableSpec) -> DataFrame:
        """Return a Silver table's records, including those flagged as invalid."""
        if spec not in self._derived:
            self._derived[spec] = self.build(spec).records().select(*spec.attributes)
        return self._derived[spec]

    def valid(self, spec: TableSpec) -> DataFrame:
        return filter_valid(self.records(spec))

    def reusable(self, df: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Materialize the selected columns so that repeated reads are cheap."""
        return materialize(df.select(*columns))

    def revisions(self) -> DataFrame:
        """Return all revisions from the pre-consolidated flight feed."""
        return self.feeds.read(feeds.FLIGHT_REVISIONS)

    def flight_rows(self) -> DataFrame:
        """Return the source rows for the flight fact table, including invalid rows and older revisions."""
        return self.revisions()

    def flights(self) -> DataFrame:
        """Return the latest valid revision of each flight."""
        return current_flights(self.revisions())

    def schedule(self) -> TypedFeed:
        """Return the schedule feed without actuals, validated against the airline and airport master data."""
        feed = read_schedule(self.feeds.read(feeds.SCHEDULE))
        return replace(
            feed,
            rows=validate_flight_codes(
                feed.rows, *map(self.records, _AIRLINE_AND_AIRPORT_SPECS)
            ),
        )

    def work_orders(self) -> DataFrame:
        """Return valid work order headers, for callers that do not need line item aggregates."""
        return filter_valid(
            read_work_orders(self.feeds.read(feeds.WORK_ORDERS)).records()
        )

    def aircraft_states(self) -> DataFrame:
        """Return the registry history. It is always read from the feed, as Silver keeps only the latest row per tail number."""
        return masters.aircraft_states(self.build(silver.AIRCRAFT)).drop(
            *feeds.INGESTION_ORDER
        )

    def holidays(self) -> DataFrame:
        return self.feeds.read(feeds.REFERENCE_DATA).select("holiday_date").dropna()

    def store(
        self, warehouse: Warehouse, spec: TableSpec, load_ts: datetime
    ) -> LoadResult:
        """Run a table's job on all its input rows and write the result to the warehouse."""
        return write_silver(
            warehouse, spec, *self.build(spec).records_and_rejects(), load_ts
        )


def write_silver(
    warehouse: Warehouse,
    spec: TableSpec,
    records: DataFrame,
    rejects: DataFrame,
    load_ts: datetime,
    merge: Callable[[Table, DataFrame, datetime], LoadResult] = upsert,
) -> LoadResult:
    """Merge a job's records, including those flagged as invalid, and quarantine its rejects."""
    merge_result, quarantine_result = run_in_parallel(
        warehouse.spark,
        lambda: merge(warehouse.table(spec), records, load_ts),
        lambda: quarantine_rejects(warehouse, spec, rejects, load_ts),
    )
    return merge_result + quarantine_result
