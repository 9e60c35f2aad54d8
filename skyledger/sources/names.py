"""Expose the warehouse tables to Spark SQL as catalog views."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from skyledger.sources.files import StorageDirectory
from skyledger.sources.warehouse import TABLES, Warehouse


def register_catalog_views(
    warehouse: Warehouse, silver_name: str = "silver", gold_name: str = "gold"
) -> None:
    """Register the 26 tables as `<silver_name>.<table>` and `<gold_name>.<table>` in the session catalog.

    Each is a view over the table's directory. The views store neither data nor file listings, so they reflect
    subsequent loads, and any session can register them without a metastore.
    """
    spark = warehouse.spark
    schemas = {"silver": silver_name, "gold": gold_name}
    if invalid_names := [
        name for name in schemas.values() if not re.fullmatch(r"\w+", name, re.ASCII)
    ]:
        raise ValueError(f"{invalid_names[0]!r} cannot name a schema")
    tables = [warehouse.for_reading(spec) for spec in TABLES.values()]
    if missing := [table.location for table in tables if not table.exists]:
        raise FileNotFoundError(f"There is no table at {', '.join(missing)}")

    for layer, schema in schemas.items():
        # Dropping a schema deletes its location, so it must not point at the layer's root directory.
        location = f"{StorageDirectory(spark, getattr(warehouse, layer)).qualified()}/_schema".replace(
            "'", r"\'"
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")
    for table in tables:
        spec, table_path = table.spec, StorageDirectory(
            spark, table.location
        ).qualified().replace("`", "``")
        columns = ", ".join(
            f"CAST(`{column.name}` AS {column.type}) AS `{column.name}`"
            for column in spec.columns
        )
        view = f"`{schemas[spec.layer]}`.{spec.name}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{table_path}`"
        )


def run_catalog_query(
    warehouse: Warehouse, sql: str, silver_name: str = "silver", gold_name: str = "gold"
) -> DataFrame:
    """Register the catalog views and run a SQL query against them."""
    register_catalog_views(warehouse, silver_name, gold_name)
    return warehouse.spark.sql(sql)
