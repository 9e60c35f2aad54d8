"""Helpers for passing arbitrarily named input columns through an operator.

Passthrough columns get encoded names, which avoids collisions with working columns and problems with dots in
names. When the names are restored, a result column replaces any input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.llm.execution import Batches, map_batches, iter_text_slices

_PASSTHROUGH_PREFIX = "carried_"


def quoted_col(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def carried(name: str) -> str:
    """Return the encoded passthrough name of an input column."""
    return _PASSTHROUGH_PREFIX + name.encode().hex()


def encode_passthrough_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Rename the input columns to their encoded names and append the given working columns."""
    columns = [quoted_col(name).alias(carried(name)) for name in df.columns]
    return df.select(
        *columns, *[column.alias(name) for name, column in working_columns.items()]
    )


def restore_passthrough_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns in their original order, then append any `results` that did not replace one."""
    names = [
        bytes.fromhex(name.removeprefix(_PASSTHROUGH_PREFIX)).decode()
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    columns = [
        (
            results.pop(name.lower()).alias(name.lower())
            if name.lower() in results
            else F.col(carried(name)).alias(name)
        )
        for name in names
    ]
    return df.select(
        *columns, *[column.alias(name) for name, column in results.items()]
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def add_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Mapping[str, Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, computed by `metrics_fn` on each slice of texts. Requires no shuffle."""
    encoded_df = encode_passthrough_columns(docs)
    metrics_schema = StructType.fromDDL(schema)
    arrow_types = {
        field.name: to_arrow_type(field.dataType) for field in metrics_schema
    }

    def add_columns(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches, column=carried("text")):
            metrics = metrics_fn(texts)
            arrays = [
                pa.array(metrics[name], arrow_type)
                for name, arrow_type in arrow_types.items()
            ]
            yield pa.record_batch(
                [*batch.columns, *arrays], names=[*batch.schema.names, *arrow_types]
            )

    metrics_df = map_batches(
        encoded_df, add_columns, StructType([*encoded_df.schema, *metrics_schema])
    )
    return restore_passthrough_columns(
        metrics_df, **{name: F.col(name) for name in arrow_types}
    )
