"""A detail table and a per-batch ledger that agree even when the job dies between the two."""

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from weirhouse.functions.times import utc_day
from weirhouse.plans.invoices.ingestion import BRONZE_SCHEMA, recorded_topic, to_bronze
from weirhouse.plans.runs import replay_days
from weirhouse.sources.base import Source
from weirhouse.sources.replay import Replay
from weirhouse.streaming.batches import chain_batch_steps, make_query_writer
from weirhouse.streaming.job import BatchCallback, StreamJob
from weirhouse.workspace import Workspace

BATCH_VIEW = "invoice_batch"

LEDGER_SCHEMA = (
    "batch_day date, n_messages bigint, n_customers bigint, total_amount double"
)
LEDGER_ENTRY_SQL = f"""
    SELECT max(day) AS batch_day,
           count(*) AS n_messages,
           count(DISTINCT value.customer_id) AS n_customers,
           sum(value.amount) AS total_amount
    FROM {BATCH_VIEW}
    HAVING n_messages > 0
"""


class DrillFailure(RuntimeError):
    """A failure raised on purpose, to rehearse recovery."""


def ledger_job(
    workspace: Workspace, topic: Source, extra_steps: Sequence[BatchCallback] = ()
) -> StreamJob:
    """Store each batch's messages, run any extra steps, and then enter the batch in the ledger.

    A step gets the batch and its number, and can query it in SQL as ``invoice_batch``. A batch
    that is in the ledger has passed every step.
    """
    detail = workspace.batch_log("invoice_detail", f"{BRONZE_SCHEMA}, day date")
    ledger = workspace.batch_log("invoice_ledger", LEDGER_SCHEMA)
    steps = [detail.write, *extra_steps, make_query_writer(LEDGER_ENTRY_SQL, ledger)]
    return StreamJob(
        "invoice-ledger",
        topic,
        lambda messages: to_bronze(messages).withColumn("day", utc_day("timestamp")),
        ledger,
        depends_on_batches=True,
        on_batch=chain_batch_steps(BATCH_VIEW, steps),
        side_tables=[detail],
    )


def audit_ledger(ledger: DataFrame, detail: DataFrame) -> DataFrame:
    """Add to each daily ledger row the number of messages that are really stored for its day."""
    stored = detail.groupBy(col("day").alias("batch_day")).agg(
        count("*").alias("n_stored")
    )
    return ledger.join(stored, "batch_day", "left").fillna(0, ["n_stored"])


def crash_between_writes(workspace: Workspace, topic: Source) -> None:
    """A recovery drill: let the next batch store its messages and die before its ledger entry."""

    def fail(batch: DataFrame, batch_id: int) -> None:
        raise DrillFailure(f"batch {batch_id} is stopped before its ledger entry")

    try:
        ledger_job(workspace, topic, [fail]).catch_up()
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise


def invoice_batch_callback_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger job day by day, with a crash and a recovery on the last day, and audit it."""
    workspace = Workspace.scratch(spark)
    with Replay(recorded_topic(spark, data_dir).read(), utc_day("timestamp")) as topic:
        job = ledger_job(workspace, topic)
        replay_days(job, topic, topic.days[:-1])
        topic.release(*topic.days[-1:])
        crash_between_writes(workspace, topic)
        job.catch_up()
    (detail,) = job.side_tables
    return audit_ledger(job.table.read(), detail.read())
