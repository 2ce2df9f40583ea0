"""Audit producers for the partitioning and uniqueness guarantees that the basic jobs assume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, xxhash64

from weirhouse.functions.times import utc_day
from weirhouse.operators.projection import drop_null_rows
from weirhouse.plans.invoices.ingestion import decode_invoices, recorded_topic
from weirhouse.plans.trades.feed import recorded_trades


def find_partition_key_violations(messages: DataFrame) -> DataFrame:
    """Return customers whose invoices span partitions or are not all keyed by customer ID.

    A topic guarantees ordering only within a partition, so consumers may see these customers'
    corrections before the original invoices.
    """
    count_exprs = {
        "n_messages": count("*"),
        "n_unkeyed": count_if(col("key").isNull()),
        "n_miskeyed": count_if(col("key") != col("customer_id")),
    }
    return (
        drop_null_rows(decode_invoices(messages), "customer_id")
        .groupBy("customer_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            count_distinct("partition").alias("n_partitions"),
        )
        .filter("n_unkeyed > 0 OR n_miskeyed > 0 OR n_partitions > 1")
    )


def count_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Count keys, redeliveries and amendments, grouped by each key's first arrival date.

    A repeated key is a redelivery if its value is also a duplicate, and an amendment otherwise.
    Values are compared by hash, so payloads are neither decoded nor shuffled.
    """
    return (
        drop_null_rows(messages, "key")
        .groupBy("key")
        .agg(
            utc_day(F.min("arrived_at")).alias("first_day"),
            count("*").alias("n_messages"),
            count_distinct(xxhash64("value")).alias("n_versions"),
        )
        .groupBy("first_day")
        .agg(
            count("*").alias("n_keys"),
            F.sum(col("n_messages") - col("n_versions")).alias("n_redeliveries"),
            F.sum(col("n_versions") - 1).alias("n_amendments"),
        )
    )


def invoice_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose recorded invoices may reach consumers out of order."""
    return find_partition_key_violations(recorded_topic(spark, data_dir).read())


def trade_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded trade redeliveries and amendments, which the basic summary double-counts."""
    return count_duplicate_deliveries(recorded_trades(spark, data_dir).read())
