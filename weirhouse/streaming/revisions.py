"""Incremental aggregation over versioned entities, counting only the latest version of each."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    stack,
    struct,
    when,
)

from weirhouse.schemas import to_struct_type
from weirhouse.sources.base import Source
from weirhouse.storage import materialize, scratch_scope
from weirhouse.streaming.job import StreamJob
from weirhouse.streaming.tuning import StateSize
from weirhouse.workspace import Workspace

# Sum amounts as decimals so that retractions leave no rounding error. Any remainder beyond the
# decimal's scale or range is summed separately as a double.
_AMOUNT_DECIMAL_TYPE = "decimal(24, 6)"
_TOTAL_DECIMAL_TYPE = "decimal(38, 6)"


class VersionedAggregator:
    """Maintains a count and sums per group from entity versions that may arrive out of order.

    Each batch has a string ``entity`` column, the ``rank`` columns that order versions, the
    ``groups`` columns and the ``amounts``. ``rank`` and ``groups`` are DDL strings. A newer version
    retracts the previous one from its group and is added to its own, so a batch updates only the
    affected groups. A group with no remaining entities is deleted. Rows with a null entity cannot
    be revised and are all counted.

    Neither table is scanned per batch. A stateful aggregation tracks each entity's latest version,
    but not the version it replaced. Each batch therefore appends the values it applied to
    ``<name>_counted``, which the same query reads back into its state in the next batch.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        *,
        rank: str,
        groups: str,
        amounts: Sequence[str],
        count: str,
    ):
        self._rank = to_struct_type(rank).names
        self._groups = to_struct_type(groups).names
        self._amounts = list(amounts)
        self._count = count
        contribution_schema = to_struct_type(
            ", ".join([groups, *(f"{amount} double" for amount in amounts)])
        )
        self.counted = workspace.batch_log(
            f"{name}_counted",
            f"entity string, batch_id bigint, terms {contribution_schema.simpleString()}",
            fold_after=None,
        )
        partial_sums_ddl = ", ".join(
            f"{amount}_terms bigint, {amount}_exact {_TOTAL_DECIMAL_TYPE}, {amount}_rest double"
            for amount in amounts
        )
        self.totals = workspace.summed_table(
            name,
            f"{groups}, {count} bigint, {partial_sums_ddl}",
            self._groups,
            count=count,
            derived={amount: _combine_partial_sums_sql(amount) for amount in amounts},
        )

    def job(
        self, name: str, source: Source, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamJob:
        """Build the streaming job that aggregates the versions produced by ``transform``."""
        return StreamJob(
            name,
            source,
            lambda messages_df: self._changes(transform(messages_df)),
            self.totals,
            StateSize.LARGE,
            # An availableNow run lists its input only once, so a second batch would miss the
            # contributions logged by the first.
            depends_on_batches=True,
            on_batch=self._apply,
            side_tables=[self.counted],
        )

    def _changes(self, versions_df: DataFrame) -> DataFrame:
        """Return entities whose latest contribution differs from the one applied to the totals."""
        contribution = struct(*self._groups, *self._amounts).alias("terms")
        is_null_entity = col("entity").isNull()
        incoming_df = versions_df.select(
            "entity",
            when(
                is_null_entity, struct(current_timestamp().alias("at"), contribution)
            ).alias("alike"),
            struct(*self._rank, contribution).alias("version"),
        )
        applied_df = self.counted.stream_writes().select(
            "entity", struct("batch_id", "terms").alias("counted")
        )
        return (
            incoming_df.unionByName(applied_df, allowMissingColumns=True)
            .groupBy("entity", "alike")
            .agg(
                F.max("version")["terms"].alias("terms"),
                F.max("counted")["terms"].alias("replaced"),
                when(is_null_entity, F.count("*")).otherwise(1).alias("weight"),
            )
            .filter(~col("terms").eqNullSafe(col("replaced")))
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            changes_df = materialize(batch_df, "revisions")
            # Even an empty write counts as new input and would trigger batches indefinitely.
            if changes_df.count():
                self.totals.write(self._increments(changes_df), batch_id)
                keyed_df = changes_df.filter(col("entity").isNotNull())
                batch_id_col = lit(batch_id).cast("bigint")
                self.counted.write(
                    keyed_df.withColumn("batch_id", batch_id_col), batch_id
                )

    def _increments(self, changes_df: DataFrame) -> DataFrame:
        signed_contributions = stack(
            lit(2), "weight", "terms", -col("weight"), "replaced"
        )
        deltas_df = (
            changes_df.select(signed_contributions.alias("sign", "terms"))
            .dropna()
            .select("sign", "terms.*")
        )
        partial_sums = [
            expr
            for amount in self._amounts
            for expr in _build_signed_partial_sums(amount)
        ]
        return deltas_df.groupBy(*self._groups).agg(
            F.sum("sign").alias(self._count), *partial_sums
        )


def _build_signed_partial_sums(name: str) -> list[Column]:
    signed_amount = col(name) * col("sign")
    decimal_amount = signed_amount.try_cast(_AMOUNT_DECIMAL_TYPE)
    return [
        F.sum(when(signed_amount.isNotNull(), col("sign"))).alias(f"{name}_terms"),
        F.sum(decimal_amount).cast(_TOTAL_DECIMAL_TYPE).alias(f"{name}_exact"),
        F.sum(signed_amount - coalesce(decimal_amount.cast("double"), lit(0.0))).alias(
            f"{name}_rest"
        ),
    ]


def _combine_partial_sums_sql(name: str) -> str:
    return (
        f"if({name}_terms > 0, coalesce(double({name}_exact), 0) + {name}_rest, NULL)"
    )
