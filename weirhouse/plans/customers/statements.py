"""Reports on bronze billing history: running balances, ageing, and distinct customer counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from weirhouse.functions.numbers import to_hundredths
from weirhouse.functions.sketches import distinct_sketch, merge_group_key
from weirhouse.functions.times import HOUR, parse_date, get_period_index, utc_day
from weirhouse.operators.ordered import running_sum, with_running_aggregates
from weirhouse.operators.projection import drop_null_rows
from weirhouse.plans.invoices.archive import read_recorded_archive

# 16,384 hashes per sketch give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_running_totals(
    bronze: DataFrame, block_size: timedelta = HOUR
) -> DataFrame:
    """Compute each customer's running total and invoice count at every billing timestamp.

    History is partitioned into blocks of ``block_size`` so no task has to sort a whole customer.
    """
    timestamp_totals = (
        _select_billed_invoices(bronze)
        .groupBy("customer_id", "timestamp")
        .agg(F.sum("amount").alias("amount"), count("*").alias("n_rows"))
    )
    running_totals = with_running_aggregates(
        timestamp_totals,
        ["customer_id"],
        "timestamp",
        get_period_index("timestamp", block_size),
        running_total=running_sum("amount"),
        running_count=running_sum("n_rows"),
    )
    return running_totals.drop("n_rows").withColumns(
        {name: to_hundredths(name) for name in ("amount", "running_total")}
    )


def compute_ageing(bronze: DataFrame) -> DataFrame:
    """Sum each customer's amounts by days-past-due bucket, as of the latest day in the table."""
    as_of = bronze.agg(utc_day(F.max("timestamp"))).scalar()
    age = col("age")
    buckets = {
        "not_due": age <= 0,
        "days_1_30": age.between(1, 30),
        "days_31_60": age.between(31, 60),
        "days_over_60": age > 60,
        "undated": age.isNull(),
    }
    bucket_sums = (
        F.sum(when(condition, col("amount")).otherwise(0.0)).alias(name)
        for name, condition in buckets.items()
    )
    return (
        _select_billed_invoices(bronze)
        .withColumn("as_of", as_of)
        .withColumn("age", datediff("as_of", parse_date(col("due_date"))))
        .groupBy("customer_id", "as_of")
        .agg(*bucket_sums)
    )


def estimate_billed_customers(bronze: DataFrame, n_days: int = 30) -> DataFrame:
    """Estimate distinct customers for each billing day and its trailing ``n_days`` window.

    The input is scanned once to build daily sketches, which are merged for the trailing windows.
    """
    daily_sketches = (
        drop_null_rows(bronze.select("value.customer_id", "timestamp"), "customer_id")
        .groupBy(utc_day("timestamp").alias("day"), merge_group_key())
        .agg(
            count("*").alias("n_rows"),
            distinct_sketch("customer_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )

    def get_same_day_value(column: str) -> Column:
        return when(col("days_later") == 0, col(column))

    def estimate_distinct(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_PRECISION))

    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(n_days - 1)))
        )
        .groupBy(date_add("day", "days_later").alias("billing_day"))
        .agg(
            F.sum(get_same_day_value("n_rows")).alias("n_rows"),
            estimate_distinct(get_same_day_value("sketch")).alias("approx_day"),
            estimate_distinct(col("sketch")).alias(f"approx_{n_days}_days"),
        )
        .filter(col("n_rows").isNotNull())
    )


def _select_billed_invoices(bronze: DataFrame) -> DataFrame:
    return drop_null_rows(
        bronze.select("value.*", "timestamp"), "customer_id", "amount"
    )


def customer_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every customer's balance after each archived invoice."""
    return compute_running_totals(read_recorded_archive(spark, data_dir))


def invoice_due_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each customer's archived amounts by days past due."""
    return compute_ageing(read_recorded_archive(spark, data_dir))


def billed_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed customers for each archived day and its trailing 30-day window."""
    return estimate_billed_customers(read_recorded_archive(spark, data_dir))
