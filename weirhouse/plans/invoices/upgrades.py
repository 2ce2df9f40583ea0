"""Evolve the schema of a live bronze invoice table without a rebuild or a checkpoint reset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirhouse.functions.times import utc_day
from weirhouse.operators.decoding import decode_messages
from weirhouse.plans.invoices.ingestion import recorded_topic
from weirhouse.plans.runs import replay_days
from weirhouse.schemas import INVOICE_SCHEMA, to_struct_type
from weirhouse.sources.base import Source
from weirhouse.sources.replay import Replay
from weirhouse.streaming.job import StreamJob
from weirhouse.workspace import Workspace

_ENVELOPE_SCHEMA = (
    "key string, topic string, timestamp timestamp, partition int, offset bigint"
)


def upgradable_ingestion_job(
    workspace: Workspace, topic: Source, upgrades: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends every message to ``invoice_bz_upgradable`` with the latest schema.

    Version 1 has the five invoice fields, and each entry in ``upgrades`` is the DDL of the fields
    added by the next version. To upgrade, stop the stream and restart it with an additional entry.
    Existing rows keep their ``schema_version`` and have nulls in fields that were added later.
    """
    value_schema = to_struct_type(", ".join([INVOICE_SCHEMA.toDDL(), *upgrades]))
    schema = to_struct_type(f"{_ENVELOPE_SCHEMA}, schema_version int").add(
        "value", value_schema
    )

    def decode(messages: DataFrame) -> DataFrame:
        versioned_df = messages.withColumn("schema_version", lit(1 + len(upgrades)))
        return decode_messages(versioned_df.select(schema.names), value_schema)

    bronze_table = workspace.widening_table("invoice_bz_upgradable", schema)
    return StreamJob("invoice-upgradable-ingestion", topic, decode, bronze_table)


def invoice_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in daily batches, adding the ``channel`` field after the first day."""
    workspace = Workspace.scratch(spark)
    with Replay(recorded_topic(spark, data_dir).read(), utc_day("timestamp")) as topic:
        replay_days(upgradable_ingestion_job(workspace, topic), topic, topic.days[:1])
        upgraded_job = upgradable_ingestion_job(workspace, topic, ["channel string"])
        replay_days(upgraded_job, topic, topic.days[1:])
    return upgraded_job.table.read().select(
        "partition", "offset", "schema_version", "value.*"
    )
