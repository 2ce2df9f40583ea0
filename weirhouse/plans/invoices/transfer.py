"""Transfer invoices to another topic and verify their delivery.

The destination is configured in the ``[destination]`` settings section. Kafka clusters use SASL
over TLS with a username and password, neither of which appears in results, logs or query plans.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from weirhouse.plans.invoices.ingestion import recorded_topic
from weirhouse.plans.invoices.publishing import invoice_messages, create_scratch_topic
from weirhouse.schemas import INVOICE_SCHEMA
from weirhouse.settings import parse_section, load_settings
from weirhouse.sources.files import parse_strictly
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.sources.topics import Topic, TopicSettings, open_topic
from weirhouse.storage import materialize


def transfer_messages(
    origins: Mapping[str, DataFrame], destination: Topic
) -> DataFrame:
    """Publish the messages of each named ``origin`` and reconcile them against the destination.

    ``n_sent`` and ``bytes_sent`` measure the published messages. ``n_confirmed`` counts the sent
    messages matched one-to-one to a destination message with the same key and value.
    """
    binary_cols = [col(name).cast("binary") for name in ("key", "value")]
    dfs = (
        df.select(lit(name).alias("origin"), *binary_cols)
        for name, df in origins.items()
    )
    # Materialize first, since a live source would have grown by the time of reconciliation.
    messages = materialize(reduce(DataFrame.unionByName, dfs), "outgoing")
    destination.publish(messages)
    return confirm_delivery(messages, destination.read()).withColumns(
        {
            "topic": lit(destination.settings.name),
            "transport": lit(destination.transport),
        }
    )


def confirm_delivery(sent_df: DataFrame, received_df: DataFrame) -> DataFrame:
    """Reconcile sent and received messages, joining on a hash to avoid shuffling payloads."""
    digest = xxhash64(isnull("key"), "key", isnull("value"), "value").alias("digest")
    sent_counts = sent_df.groupBy("origin", digest).agg(
        count("*").alias("n_sent"), F.sum(octet_length("value")).alias("bytes_sent")
    )
    received_counts = received_df.groupBy(digest).agg(count("*").alias("n_received"))
    prior_origins = (
        Window.partitionBy("digest")
        .orderBy("origin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_unmatched = zeroifnull("n_received") - zeroifnull(
        F.sum("n_sent").over(prior_origins)
    )
    return (
        sent_counts.join(received_counts, "digest", "left")
        .withColumn("n_confirmed", least("n_sent", greatest(n_unmatched, lit(0))))
        .groupBy("origin")
        .agg(
            F.sum("n_sent").alias("n_sent"),
            zeroifnull(F.sum("bytes_sent")).alias("bytes_sent"),
            F.sum("n_confirmed").alias("n_confirmed"),
        )
    )


def secured_topic_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer the recorded files and topic to the configured destination, and verify delivery.

    If the environment has no ``[destination]`` section, this is a dry run against a scratch
    folder, as indicated by the ``transport`` column.
    """
    destination_config = load_settings()["destination"]
    if destination_config:
        destination = open_topic(
            spark, parse_section(TopicSettings, destination_config)
        )
    else:
        destination = create_scratch_topic(spark)
    files = open_recorded_source(spark, data_dir, "invoice_files").read()
    origins = {
        "files": invoice_messages(parse_strictly(files, INVOICE_SCHEMA)),
        "topic": recorded_topic(spark, data_dir).read(),
    }
    return transfer_messages(origins, destination)
