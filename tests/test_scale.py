"""Test the query plan properties needed to handle large or skewed data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.model import silver
from skyledger.operators import sizing
from skyledger.operators.lookups import lookup_join
from skyledger.operators.merge import MERGE_ACTION_COL, classify_changes_with_fallback
from skyledger.operators.ordered import RANGE_ID_COL, partition_by_range
from skyledger.plans.silver.flights import current_flights_on
from skyledger.plans.silver.layer import SilverLayer
from skyledger.session import materialize, get_checkpoint_dir, write_scratch_table
from tests.helpers import T1, collect_multiset, collect_by_key, get_query_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which every other row has key 0."""
    return spark.range(40_000, numPartitions=8).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )


def test_deduplicates_before_shuffle_and_prunes_unused_columns(spark, small_inputs):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(
            SilverLayer(spark, small_inputs).flights().select("delay_minutes")
        )
    pre_shuffle_plan = plan[plan.index("Exchange") :]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan
    assert "EqualTo(dq_valid_flag,true)" in pre_shuffle_plan
    assert "tail_number" not in plan


def test_payloads_are_parsed_once_and_cutoff_filter_is_pushed_down(spark, small_inputs):
    events = SilverLayer(spark, small_inputs).build(
        silver.FLIGHT_EVENTS, ingested_before=T1
    )
    plan = get_query_plan(events.complete_rows().filter("dq_valid_flag"))
    assert plan.count("from_json") == 1
    assert "LessThan(ingested_ts" in plan


def test_skew_join_applies_when_lookup_is_aggregated_by_join_key(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined = lookup_join(
            skewed, skewed.groupBy("key").count(), ["key"], hot_keys=True
        )
        assert len(joined.collect()) == 40_000
        assert "skew=true" in get_query_plan(joined)


def test_aggregated_lookup_is_not_reshuffled_by_default(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_query_plan(
                lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
            ).count("Exchange")
            == 2
        )


def test_null_keys_are_spread_across_partitions_and_stay_unmatched(
    spark, skewed, many_partitions
):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    lookup_df = skewed.select(
        F.explode(F.array("id", F.hash("id"))).alias("key"), F.lit(1).alias("value")
    ).distinct()
    with settings(spark, NO_BROADCAST_CONF):
        joined = lookup_join(df, lookup_df, ["key"], scatter_nulls_by="id")
        assert collect_multiset(joined) == collect_multiset(
            lookup_join(df, lookup_df, ["key"])
        )
        assert (
            max(collect_multiset(joined, F.spark_partition_id(), "value").values())
            < 40_000 / 8
        )


def test_rerun_pushes_date_filter_down_to_scan(spark, small_inputs):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(
            current_flights_on(
                SilverLayer(spark, small_inputs).revisions(), [20240301, 20240302]
            )
        )
    assert "In(flight_date, [2024-03-01,2024-03-02])" in plan


def test_range_partitioning_balances_a_hot_key(skewed, many_partitions):
    partition_sizes = collect_by_key(
        partition_by_range(skewed, ["key", "id"]).groupBy(RANGE_ID_COL).count(),
        RANGE_ID_COL,
        "count",
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 2 * 40_000 / 8


def test_salting_spreads_hot_and_null_keys_without_changing_results(
    spark, skewed, many_partitions
):
    df = skewed.withColumn("key", F.when(F.col("id") % 4 != 1, F.col("key")))
    lookup_df = spark.range(0, 40_000, 3).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    with settings(spark, NO_BROADCAST_CONF):
        salted = sizing.salted_lookup(df, lookup_df, "key", spread_by="id")
        assert collect_multiset(salted) == collect_multiset(
            lookup_join(df, lookup_df, ["key"])
        )
        assert (
            max(collect_multiset(salted, F.spark_partition_id()).values()) < 40_000 / 4
        )


@pytest.mark.parametrize(("limit", "rows_left"), [(10_000, 50), (100, 40_000)])
def test_prefilter_broadcasts_only_batches_within_size_limit(
    spark, skewed, monkeypatch, limit, rows_left
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", limit)
    with settings(spark, NO_BROADCAST_CONF):
        filtered = sizing.prefilter_by_keys(skewed, spark.range(50), ["id"])
        assert "hashpartitioning" not in get_query_plan(filtered)
        assert filtered.count() == rows_left


def test_fallback_matching_avoids_cartesian_product_on_hot_key(spark, skewed):
    df = skewed.withColumn("schedule_id", F.nullif("key", F.lit(0)))
    with settings(spark, NO_BROADCAST_CONF):
        changes = classify_changes_with_fallback(df, df, "schedule_id", ["key"])
        assert collect_multiset(changes, MERGE_ACTION_COL) == {
            ("UPDATE",): 20_000,
            ("CONFLICT",): 20_000,
        }
        plan = get_query_plan(changes)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
    assert (
        materialize(session.range(3)).count()
        == write_scratch_table(session.range(3)).count()
        == 3
    )
    assert sorted(path.name.partition("-")[0] for path in tmp_path.glob("*/*")) == [
        "pass",
        "rdd",
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
