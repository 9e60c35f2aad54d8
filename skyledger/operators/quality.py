"""Data quality flags: apply rules, filter by validity and fail loads that contain invalid rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_FLAG_COL = "dq_valid_flag"
REJECT_REASON_COL = "dq_reject_reason"


class ValidationError(ValueError):
    """Raised when data violates a rule that must stop the load."""


def apply_dq_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Flag rows as invalid where any rule is true, appending those rules' labels to any existing reject reasons."""
    existing_reasons = (
        [F.col(REJECT_REASON_COL)] if REJECT_REASON_COL in df.columns else []
    )
    reasons = F.concat_ws(
        "; ",
        *existing_reasons,
        *[F.when(is_violated, label) for label, is_violated in rules.items()],
    )
    is_valid = F.col(REJECT_REASON_COL) == ""
    return df.withColumn(REJECT_REASON_COL, reasons).withColumns(
        {
            VALID_FLAG_COL: is_valid,
            REJECT_REASON_COL: F.when(~is_valid, F.col(REJECT_REASON_COL)),
        }
    )


def is_invalid() -> Column:
    """Return a predicate that matches rows whose validity flag is false or null."""
    return F.col(VALID_FLAG_COL).isNull() | ~F.col(VALID_FLAG_COL)


def filter_valid(df: DataFrame) -> DataFrame:
    return df.filter(F.col(VALID_FLAG_COL))


def filter_invalid(df: DataFrame) -> DataFrame:
    return df.filter(is_invalid())


def dq_gate(df: DataFrame, source: str) -> DataFrame:
    """Return `df` if all rows are valid, otherwise raise `ValidationError`. Only the flag column is read."""
    invalid_count = filter_invalid(df).count()
    if invalid_count:
        raise ValidationError(
            f"Validation failed: {invalid_count} row(s) of {source} are not flagged valid"
        )
    return df
