"""Subscription growth and churn reports for data products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize


def monthly_movement(subscriptions: DataFrame) -> DataFrame:
    """Count started, ended and month-end active subscriptions, and active customers, per product and month.

    Months range from the earliest to the latest start date. Instead of being exploded into one row per active
    month, each subscription emits +1 when it starts and -1 when it expires, and running sums give the active
    counts. A customer is gained when their own running sum rises above zero and lost when it returns to zero.
    All windows run over monthly aggregates.
    """
    start_date = F.col("start_date")
    end_date = F.col("end_date")
    valid_df = subscriptions.filter(
        start_date.isNotNull() & (end_date.isNull() | (end_date >= start_date))
    )
    count_cols = ["started_count", "ended_count", "active_count"]

    def build_delta(
        event_date: Column, started: int = 0, ended: int = 0, active: int = 0
    ) -> Column:
        delta_cols = [
            F.lit(delta).alias(name)
            for name, delta in zip(count_cols, (started, ended, active))
        ]
        return F.struct(F.trunc(event_date, "month").alias("month"), *delta_cols)

    delta_array = F.array(
        build_delta(start_date, started=1, active=1),
        build_delta(end_date, ended=1),
        build_delta(F.date_add(end_date, 1), active=-1),
    )
    customer_deltas = valid_df.select(
        "product_code", "customer_id", F.inline(delta_array)
    ).filter(F.isnotnull("month"))
    customer_deltas = customer_deltas.groupBy(
        "product_code", "customer_id", "month"
    ).agg(*[F.sum(name).alias(name) for name in count_cols])

    running_active_count = F.sum("active_count").over(
        Window.partitionBy("product_code", "customer_id").orderBy("month")
    )
    active_customer_delta = (running_active_count > 0).cast("int") - (
        running_active_count - F.col("active_count") > 0
    ).cast("int")
    measure_cols = [*count_cols, "active_customers"]
    product_deltas = customer_deltas.withColumn(
        "active_customers", active_customer_delta
    ).groupBy("product_code", "month")
    product_deltas = materialize(
        product_deltas.agg(*[F.sum(name).alias(name) for name in measure_cols])
    )

    months = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    months = product_deltas.filter(F.col("started_count") > 0).agg(months).scalar()
    month_spine = (
        product_deltas.select("product_code").distinct().withColumn("months", months)
    )
    month_spine = month_spine.select("product_code", F.explode("months").alias("month"))
    cumulative_window = Window.partitionBy("product_code").orderBy("month")
    filled_df = month_spine.join(
        product_deltas, ["product_code", "month"], "left"
    ).fillna(0, subset=measure_cols)
    return filled_df.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("active_count", "active_customers")
        }
    )
