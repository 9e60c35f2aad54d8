from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.operators import merge
from skyledger.operators.assertions import find_as_of_misses, count_version_violations
from skyledger.operators.keys import assign_surrogate_keys, partition_for_key_assignment
from skyledger.operators.lookups import (
    END,
    EFFECTIVE_START,
    add_exists_flag,
    lookup_as_of,
    lookup_via_bridge,
)
from skyledger.operators.merge import MERGE_ACTION_COL
from skyledger.operators.ordered import RANGE_ID_COL
from skyledger.operators.quality import ValidationError, dq_gate, filter_valid
from skyledger.operators.versions import (
    CURRENT_FLAG_COL,
    classify_scd2_changes,
    build_scd2_history,
)
from tests.helpers import T1, T2, collect_multiset, collect_by_key, frame


def january_date(day: int) -> date:
    return date(2024, 1, day)


def test_dq_gate_treats_null_flag_as_invalid(spark):
    df = frame(spark, "dq_valid_flag boolean", (True,), (False,), (None,))
    assert dq_gate(filter_valid(df), "flights").count() == 1
    with pytest.raises(
        ValidationError, match=r"Validation failed: 2 row\(s\) of flights"
    ):
        dq_gate(df, "flights")


def test_upsert_overwrites_with_nulls_and_preserves_created_timestamp(spark):
    ddl = "id string, delay int, created timestamp_ntz, updated timestamp_ntz"
    target = frame(spark, ddl, ("a", 5, T1, T1), ("b", 6, T1, T1), (None, 7, T1, T1))
    source = frame(spark, "id string, delay int", ("a", None), ("c", 8), (None, 9))
    merged = merge.merge_upsert(target, source, ["id"], carry=["created"])
    merged = merge.stamp_audit_columns(merged, T2, "created", "updated")
    assert collect_by_key(
        merged, "id", "delay", "created", "updated", MERGE_ACTION_COL
    ) == {
        "a": (None, T1, T2, "UPDATE"),
        "b": (6, T1, T1, "KEEP"),
        "c": (8, T2, T2, "INSERT"),
        None: (9, T1, T2, "UPDATE"),
    }
    assert tuple(merged.agg(*merge.merge_count_aggregates()).first()) == (1, 2)


def test_fallback_matching(spark):
    target = frame(
        spark,
        "row int, id string, slot string",
        *[
            (1, "S", "x"),
            (2, None, None),
            (3, None, "twin"),
            (4, None, "twin"),
            (5, None, "wanted"),
            (6, None, "was"),
        ],
    )
    source = frame(
        spark,
        "name string, id string, slot string",
        ("by id", "S", "y"),
        ("null slot", None, None),
        ("both twins", None, "twin"),
        ("rival", None, "wanted"),
        ("rival", None, "wanted"),
        ("gained an id", "T", "was"),
        ("new", None, "x"),
        ("new", None, "x"),
    )
    assert collect_multiset(
        merge.classify_changes_with_fallback(
            target, source, "id", ["slot"], carry=["row"]
        ),
        "name",
        MERGE_ACTION_COL,
        "row",
    ) == {
        ("rival", "CONFLICT", None): 2,
        ("by id", "UPDATE", 1): 1,
        ("null slot", "UPDATE", 2): 1,
        ("both twins", "UPDATE", 3): 1,
        ("both twins", "UPDATE", 4): 1,
        ("gained an id", "INSERT", None): 1,
        ("new", "INSERT", None): 2,
    }


def test_stale_and_duplicate_versions_are_ignored(spark):
    target = frame(spark, "id int, version int", (1, 5), (2, 5), (3, 5))
    source = frame(spark, "id int, version int", (1, 4), (2, 5), (3, 6), (4, 1))
    assert collect_by_key(
        merge.classify_newer_changes(target, source, ["id"], ["version"]),
        "id",
        MERGE_ACTION_COL,
    ) == {3: "UPDATE", 4: "INSERT"}


@pytest.mark.parametrize("input_partitions", [1, 13])
def test_surrogate_keys_are_dense_and_independent_of_partitioning(
    spark, many_partitions, input_partitions
):
    existing_key_col = F.when(
        F.col("id").between(100, 399) | (F.col("id") % 7 == 0), -F.col("id")
    )
    df = (
        spark.range(600)
        .withColumn("key", existing_key_col)
        .repartition(input_partitions)
    )
    existing_keys = {
        row_id: -row_id
        for row_id in range(600)
        if 100 <= row_id < 400 or row_id % 7 == 0
    }
    new_keys = {
        row_id: key
        for key, row_id in enumerate(
            sorted(set(range(600)) - set(existing_keys)), start=51
        )
    }
    partitioned = partition_for_key_assignment(df, "key", ["id"])
    new_row_counts = collect_by_key(
        partitioned.filter("key IS NULL").groupBy(RANGE_ID_COL).count(),
        RANGE_ID_COL,
        "count",
    )
    assert (
        collect_by_key(
            assign_surrogate_keys(partitioned, "key", new_row_counts, after=50),
            "id",
            "key",
        )
        == existing_keys | new_keys
    )


def test_scd2_creates_new_version_when_value_reverts_or_becomes_null(spark):
    owners = [None, None, "A", "A", "B", "A", None]
    daily_rows = [
        ("N1", january_date(day), owner) for day, owner in enumerate(owners, start=1)
    ]
    states = frame(
        spark, f"tail string, {EFFECTIVE_START} date, owner string", *daily_rows
    )
    history = build_scd2_history(states, "tail", ["owner"])
    assert collect_by_key(history, EFFECTIVE_START, "owner", END, CURRENT_FLAG_COL) == {
        january_date(1): (None, january_date(2), False),
        january_date(3): ("A", january_date(4), False),
        january_date(5): ("B", january_date(5), False),
        january_date(6): ("A", january_date(6), False),
        january_date(7): (None, None, True),
    }
    assert count_version_violations(history, ["tail"], "owner").isEmpty()


def test_scd2_classifies_changes_against_existing_history(spark):
    ddl = f"tail string, {EFFECTIVE_START} date, owner string"
    target = frame(
        spark,
        ddl,
        *[
            (tail, january_date(1), "A")
            for tail in ("changed", "same", "same day", "absent")
        ],
    )
    target = build_scd2_history(target, "tail", ["owner"]).withColumn(
        "key", F.col("tail")
    )
    states = frame(
        spark,
        ddl,
        ("changed", january_date(9), "B"),
        ("same", january_date(9), "A"),
        ("same day", january_date(1), "B"),
        ("new", january_date(9), "A"),
    )
    changes = classify_scd2_changes(target, states, "tail", ["owner"], carry=["key"])
    assert collect_multiset(
        changes, "tail", "key", "owner", EFFECTIVE_START, END
    ) == Counter(
        [
            ("changed", "changed", "A", january_date(1), january_date(8)),
            ("changed", None, "B", january_date(9), None),
            ("same", "same", "A", january_date(1), None),
            ("same day", "same day", "B", january_date(1), None),
            ("new", None, "A", january_date(9), None),
        ]
    )


def test_as_of_lookup_has_inclusive_bounds_and_reports_miss_reasons(spark):
    versions = frame(
        spark,
        f"tail string, version int, {EFFECTIVE_START} date, {END} date",
        *[
            ("N1", 1, january_date(3), january_date(15)),
            ("N1", 2, january_date(16), january_date(20)),
            ("N1", 3, january_date(25), None),
        ],
    )
    tail_days = [("N1", day) for day in (2, 3, 15, 16, 22, 31)] + [("N2", 4), (None, 5)]
    flights = frame(
        spark,
        "id int, tail string, day date",
        *[(day, tail, january_date(day)) for tail, day in tail_days],
    )
    version_by_id = collect_by_key(
        lookup_as_of(flights, versions, ["tail"], "day", ["version"]), "id", "version"
    )
    assert version_by_id == {
        2: None,
        3: 1,
        15: 1,
        16: 2,
        22: None,
        31: 3,
        4: None,
        5: None,
    }
    miss_reasons = collect_by_key(
        find_as_of_misses(flights, versions, "tail", "day"), "id", "reason"
    )
    assert miss_reasons == {
        2: "BEFORE_FIRST_VERSION",
        22: "OUTSIDE_VERSIONS",
        4: "UNKNOWN_KEY",
    }


def test_bridge_and_existence_lookups_preserve_input_rows(spark):
    flights = frame(spark, "route string", ("A-B",), ("B-A",), ("A-C",), (None,))
    bridge = frame(
        spark, "route string, origin int, destination int", ("A-B", 1, 2), ("B-A", 2, 1)
    )
    dimension = frame(
        spark, "key int, origin int, destination int", (10, 1, 2), (20, 2, 1)
    )
    joined = lookup_via_bridge(
        flights, bridge, dimension, ["route"], ["origin", "destination"]
    )
    flagged = add_exists_flag(joined, bridge.union(bridge), ["route"], "known")
    assert collect_by_key(flagged, "route", "key", "known") == {
        "A-B": (10, True),
        "B-A": (20, True),
        "A-C": (None, False),
        None: (None, False),
    }
