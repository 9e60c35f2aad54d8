"""Parse the JSON payloads of event-bus messages into Silver flight events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.aviation import flight_id
from skyledger.plans.silver.reading import (
    Field,
    TypedFeed,
    codes,
    day,
    integer_field,
    timestamp_field,
    read_fields,
    text_fields,
)
from skyledger.sources.feeds import EVENTS

PAYLOAD_FIELDS = {
    "event_timestamp": timestamp_field("event_timestamp"),
    **codes("carrier_code", "event_type_code"),
    **text_fields("flight_number", "producer_system", "consumer_system"),
    "flight_date": day("flight_date"),
    "message_size_bytes": integer_field("message_size_bytes"),
    "event_count": integer_field("event_count"),
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match JSON numbers and strings. The third pattern resumes at the previous match and finds the next number after a colon.
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^":]++|{_JSON_STRING_PATTERN}|:(?!\s*+{_JSON_NUMBER_PATTERN}))*+:\s*+)({_JSON_NUMBER_PATTERN})'
# Match numbers that the parser would reformat: negative zero and those with a fraction or an exponent.
_REFORMATTED_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE])"


def extract_event_payload(
    messages: DataFrame, field_names: Iterable[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Add the payload fields as raw strings, plus `well_formed`. Fields are null unless the payload is one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the payload is wrapped
    in an array and followed by a sentinel element holding its hash, which a payload cannot forge. The parser reaches
    the sentinel only after exactly one complete value. Numbers that it would reformat are quoted beforehand.
    """
    field_names, payload = list(field_names), F.col("payload")
    element_schema = ", ".join(f"{name} string" for name in (*field_names, "_seal"))
    quoted_payload = F.when(
        payload.rlike(_REFORMATTED_NUMBER_PATTERN),
        F.regexp_replace(payload, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    )
    envelope = F.concat(
        F.lit("["),
        quoted_payload.otherwise(payload),
        F.lit(',{"_seal":"'),
        "_seal",
        F.lit('"}]'),
    )
    parsed_envelope = F.from_json(
        envelope, f"array<struct<{element_schema}>>", _STRICT_JSON
    )
    # explode() blocks predicate pushdown, so each payload is parsed exactly once.
    parsed_df = messages.withColumn("_seal", F.md5(payload)).withColumn(
        "_envelope", F.explode(F.array(parsed_envelope))
    )
    has_valid_sentinel = (F.size("_envelope") == 2) & (
        F.get("_envelope", 1)["_seal"] == F.col("_seal")
    )
    parsed_df = parsed_df.withColumn(
        "_body", F.when(has_valid_sentinel, F.get("_envelope", 0))
    )
    payload_columns = [f"_body.{name}" for name in field_names]
    return parsed_df.select(
        *messages.columns, *payload_columns, F.isnotnull("_body").alias("well_formed")
    )


def slv_flight_events(messages: DataFrame) -> TypedFeed:
    """Parse events, keyed by message id. The referenced flight and event type do not have to exist yet."""
    fields = {"event_id": Field("message_id"), **PAYLOAD_FIELDS}
    df = read_fields(extract_event_payload(messages), fields, messages.columns).fillna(
        {"event_count": 1}
    )
    df = df.withColumn("flight_id", F.when(F.isnotnull("flight_number"), flight_id()))
    return TypedFeed(EVENTS, df, ["event_id"], ["event_id", "event_timestamp"])
