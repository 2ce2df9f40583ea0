"""Key-based joins, and upserts for tables without native MERGE support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    first,
    lit,
    struct,
    when,
)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    """Run an inner, left, semi or anti join, null-safe by default, keeping the left join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) if null_safe else col(key) == col(right_key)
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Return the upserted target, with an ``action`` of 'updated', 'inserted' or 'kept' per row.

    Matched rows take all source values, including nulls. Target rows that share a key are all
    updated. Duplicate source keys are ambiguous and fail the job that computes the result, so the
    destination table is left unchanged.

    Uses a left join plus an anti join because Spark cannot split the skewed partitions of a full
    outer join.
    """
    value_cols = [name for name in source.columns if name not in keys]
    validated_source = _ensure_unique_keys(source, keys, value_cols, null_safe)
    updates = col("_fresh")
    matched = updates.isNotNull()
    updated_target = (
        join_on_keys(target, validated_source, keys, "left", null_safe)
        .withColumns(
            {
                name: when(matched, updates[name]).otherwise(col(name))
                for name in value_cols
            }
        )
        .withColumn("action", when(matched, "updated").otherwise("kept"))
    )
    target_keys = target.select(*keys).distinct()
    inserts = join_on_keys(
        validated_source, target_keys, keys, "left_anti", null_safe
    ).select(*keys, "_fresh.*", lit("inserted").alias("action"))
    return updated_target.drop("_fresh").unionByName(inserts, allowMissingColumns=True)


def _ensure_unique_keys(
    source: DataFrame, keys: Sequence[str], value_cols: Sequence[str], null_safe: bool
) -> DataFrame:
    packed = source.select(*keys, struct(*value_cols).alias("_fresh"))
    can_match = lit(True)
    if not null_safe:
        for key in keys:
            can_match &= col(key).isNotNull()
    error_msg = concat(
        lit("the source holds a key twice: "), struct(*keys).cast("string")
    )
    validated = (
        packed.filter(can_match)
        .groupBy(*keys)
        .agg(first("_fresh").alias("_fresh"), count("*").alias("_copies"))
        .filter(assert_true(col("_copies") == 1, error_msg).isNull())
    )
    return validated.drop("_copies").unionByName(packed.filter(~can_match))
