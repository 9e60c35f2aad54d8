"""The Silver layer of a persisted warehouse, loaded incrementally from the rows ingested since the last run.

A new row supersedes any stored row with the same key, so most tables only need an upsert. Where a record combines
rows from several batches, the parsed rows are kept in staging (`held_*`) tables, and only the dates or keys affected
by new rows are rebuilt. Stored records are also revalidated when a master record they reference becomes valid or
stops being valid.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.temporal import collect_date_keys, date_keys_predicate
from skyledger.model import silver
from skyledger.model.spec import ColumnSpec, TableSpec
from skyledger.operators.lookups import filter_by_any_value, revalidate_references
from skyledger.operators.merge import filter_new_rows
from skyledger.operators.placement import with_source_split
from skyledger.operators.sizing import (
    exceeds_row_threshold,
    prefilter_by_keys,
    filter_by_keys,
    exclude_by_keys,
)
from skyledger.plans.changes import ChangeSet
from skyledger.plans.loads import clustered, upsert_changed
from skyledger.plans.result import LoadResult
from skyledger.plans.silver import flights, maintenance, masters
from skyledger.plans.silver.layer import JOBS, SilverLayer, write_silver
from skyledger.plans.silver.reading import TypedFeed
from skyledger.session import run_in_parallel
from skyledger.sources import feeds
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse


class StoredSilverLayer(SilverLayer):
    """A Silver layer backed by warehouse tables, plus the feed rows ingested between `since` and `before`."""

    def __init__(
        self,
        warehouse: Warehouse,
        input_location: str,
        since: datetime | None = None,
        before: datetime | None = None,
    ):
        super().__init__(warehouse.spark, input_location, since, before)
        self._warehouse = warehouse

    def records(self, spec: TableSpec) -> DataFrame:
        return self._warehouse.read(spec)

    def reusable(self, df: DataFrame, columns=("*",)) -> DataFrame:
        return df.select(*columns)

    def flight_rows(self) -> DataFrame:
        return self.records(silver.FLIGHT_OPERATIONS)

    def flights(self) -> DataFrame:
        return self.valid(silver.FLIGHT_OPERATIONS)

    def aircraft_states(self) -> DataFrame:
        return masters.aircraft_states(self._held_registry()).drop(
            *feeds.INGESTION_ORDER
        )

    def store(
        self, warehouse: Warehouse, spec: TableSpec, load_ts: datetime
    ) -> LoadResult:
        """Incrementally load one table. Unchanged records are skipped and do not trigger a partition rewrite."""
        changes = ChangeSet.awaiting(warehouse, spec, load_ts)
        match spec:
            case silver.FLIGHT_OPERATIONS:
                records_df, rejects_df = self._flights(changes)
            case silver.AIRCRAFT_MAINTENANCE:
                records_df, rejects_df = self._work_orders()
            case silver.AIRCRAFT:
                incoming_feed = self._hold(
                    masters.read_registry(self.feeds.read(feeds.REGISTRY))
                )
                records_df = self._held_registry().records()
                rejects_df = self._with_operators(incoming_feed).rejects()
            case _:
                records_df, rejects_df = self.build(spec).records_and_rejects()
                if changes and JOBS[spec].parents:
                    revalidated_df = filter_new_rows(
                        records_df, self._revalidated(spec, changes), spec.key
                    )
                    records_df = records_df.select(*spec.attributes).unionByName(
                        revalidated_df.select(*spec.attributes)
                    )
        return write_silver(
            warehouse,
            spec,
            records_df,
            rejects_df,
            load_ts,
            merge=partial(upsert_changed, keep_former=True),
        )

    def _revalidated(self, spec: TableSpec, changes: ChangeSet) -> DataFrame:
        """Revalidate and return the stored records that reference a master record whose validity has changed."""
        parents_by_name = {parent.name: parent for parent in JOBS[spec].parents}
        parents = {
            column.name: parents_by_name[column.parent]
            for column in spec.columns
            if column.parent in parents_by_name
        }
        changed_keys = {
            column: changes.differences(parent, *parent.key)
            for column, parent in parents.items()
        }
        references = {
            column: (self.records(parent), parent.key[0])
            for column, parent in parents.items()
        }
        return revalidate_references(
            filter_by_any_value(self.records(spec), changed_keys), references
        )

    def _flights(self, changes: ChangeSet | None) -> tuple[DataFrame, DataFrame]:
        """Rebuild the legs of affected dates and add new flight revisions that are not in the schedule."""
        spec = silver.FLIGHT_OPERATIONS
        typed_feeds = flights.read_flight_feeds(*map(self.feeds.read, JOBS[spec].feeds))
        incoming_feeds = run_in_parallel(
            self.feeds.spark, *[partial(self._hold, feed) for feed in typed_feeds]
        )
        schedule_table, _, tracks_table = tables = [
            self._held_table(feed) for feed in typed_feeds
        ]

        affected_dfs = [feed.complete_rows() for feed in incoming_feeds]
        if changes:
            carriers_df, airports_df = (
                changes.differences(parent, *parent.key)
                for parent in JOBS[spec].parents
            )
            changed_codes = {
                "carrier_code": carriers_df,
                "origin_airport_code": airports_df,
                "destination_airport_code": airports_df,
            }
            prefixes_df = changes.differences(
                silver.AIRLINE, "airline_code", "icao_code"
            ).select("icao_code")
            tracks_df = tracks_table.read().withColumn(
                "prefix", F.substring("callsign", 1, 3)
            )
            affected_dfs += [
                filter_by_any_value(schedule_table.read(), changed_codes),
                filter_by_any_value(tracks_df, {"prefix": prefixes_df}),
            ]
        date_keys = collect_date_keys(
            reduce(DataFrame.union, [df.select("flight_date") for df in affected_dfs]),
            "flight_date",
        )

        staged = [
            table.read(table.periods_of_dates(date_keys)).filter(
                date_keys_predicate("flight_date", date_keys)
            )
            for table in tables
        ]
        staged = [replace(feed, rows=df) for feed, df in zip(incoming_feeds, staged)]
        legs_df, unmatched_df = flights.consolidate_flights(
            *staged, *map(self.records, JOBS[spec].parents)
        )
        revisions_df = self.revisions()
        scheduled_ids_df = prefilter_by_keys(
            schedule_table.read().select("flight_id"), revisions_df, ["flight_id"]
        )
        unscheduled_df = flights.get_latest_unscheduled_flights(
            revisions_df, scheduled_ids_df
        ).drop("ingest_seq", *spec.stamps)
        records_df = legs_df.select(*spec.attributes).unionByName(
            unscheduled_df, allowMissingColumns=True
        )
        return records_df, reduce(
            DataFrame.unionByName,
            [feed.rejects() for feed in incoming_feeds],
            unmatched_df,
        )

    def _work_orders(self) -> tuple[DataFrame, DataFrame]:
        """Rebuild the work orders that have a new header or line, aggregating effort over all their lines."""
        headers, lines = run_in_parallel(
            self.feeds.spark,
            maintenance.read_work_orders(
                self.feeds.read(feeds.WORK_ORDERS)
            ).parsed_once,
            partial(
                self._hold,
                maintenance.read_work_lines(self.feeds.read(feeds.WORK_LINES)),
            ),
        )
        incoming_df = headers.records().drop(*feeds.INGESTION_ORDER)
        stored_df = filter_by_keys(
            self.records(silver.AIRCRAFT_MAINTENANCE),
            lines.complete_rows(),
            headers.key,
        )
        orders_df = incoming_df.unionByName(
            filter_new_rows(incoming_df, stored_df, headers.key).select(
                *incoming_df.columns
            )
        )
        all_lines = replace(
            lines,
            rows=prefilter_by_keys(
                self._held_table(lines).read(), orders_df, headers.key
            ),
        )
        return maintenance.rollup_work_orders(
            orders_df, all_lines
        ), maintenance.get_work_order_rejects(headers, lines, orders_df)

    def _held_registry(self) -> TypedFeed:
        """Return all staged registry rows, with operators resolved against the current airlines.

        The registry is small compared with any fact table, so it is read in full.
        """
        feed = masters.read_registry(self.feeds.read(feeds.REGISTRY))
        return self._with_operators(
            replace(feed, rows=self._held_table(feed).read(), is_stored=True)
        )

    def _with_operators(self, registry: TypedFeed) -> TypedFeed:
        return masters.with_operator_codes(registry, self.records(silver.AIRLINE))

    def _held_table(self, feed: TypedFeed) -> Table:
        column_types = dict(feed.complete_rows().dtypes)
        date_col = "flight_date" if "flight_date" in column_types else None
        column_specs = tuple(ColumnSpec(*column) for column in column_types.items())
        return self._warehouse.table(
            TableSpec("silver", f"held_{feed.name}", column_specs, dated_by=date_col)
        )

    def _hold(self, feed: TypedFeed) -> TypedFeed:
        """Parse incoming rows once and append the complete ones to the staging table, skipping any already there."""
        feed, table = feed.parsed_once(), self._held_table(feed)
        incoming_df = feed.complete_rows()
        if exceeds_row_threshold(incoming_df):
            incoming_df = with_source_split(incoming_df)
        if table.periods:
            existing_df = table.read(table.periods_of(incoming_df)).filter(
                self.feeds.has_arrived("ingested_ts")
            )
            incoming_df = exclude_by_keys(incoming_df, existing_df, ["ingest_seq"])
        table.write(clustered(table, incoming_df))
        return feed
