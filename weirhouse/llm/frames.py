"""DataFrame helpers for adding result columns while handling name collisions and key skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    split,
    xxhash64,
)

MAX_ID = 2**63 - 1
MIN_ID = -(2**63)
DOCUMENT_KEY = ["id", "tag"]
WHITE_SPACE = r"[\x20\x09-\x0D]"

_MIN_SALTS = 256
_BLOOM_FILTER_WORDS = 1 << 20


def document_key() -> list[Column]:
    """Return the ``id`` and ``tag`` columns that identify documents despite null or duplicate ids.

    Rows with the same id and text share a key. Null ids sort last.
    """
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(MAX_ID)).alias("id"),
        F.hash(col("text").cast("string"), doc_id.isNull()).alias("tag"),
    ]


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"{WHITE_SPACE}+"), "")


def get_unused_column_prefix(rows: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    prefix = "_work"
    while any(column.lower().startswith(prefix) for column in rows.columns):
        prefix += "_"
    return prefix


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_column = get_unused_column_prefix(rows) + "fields"
    struct_df = rows.withColumn(temp_column, struct)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def with_document_attributes(
    docs: DataFrame,
    attributes: DataFrame,
    derive: Callable[[Column], Column | dict[str, Column]],
) -> DataFrame:
    """Left-join ``attributes`` and add the columns or struct fields returned by ``derive``.

    ``attributes`` must have at most one row per document key. ``derive`` receives that row as a
    struct, which is null for unmatched documents, and may also use the document's own columns.
    """
    prefix = get_unused_column_prefix(docs)
    attribute_struct = col(prefix)
    # Precompute the join key columns so that the text is not shuffled unless it is used downstream.
    keyed_docs = docs.withColumns(
        dict(zip((prefix + field for field in DOCUMENT_KEY), document_key()))
    )
    join_condition = [
        col(prefix + field) == attribute_struct[field] for field in DOCUMENT_KEY
    ]
    joined = keyed_docs.join(
        attributes.select(F.struct("*").alias(prefix)), join_condition, "left"
    )
    derived = derive(attribute_struct)
    enriched = (
        joined.withColumns(derived)
        if isinstance(derived, dict)
        else with_struct_fields(joined, derived)
    )
    return enriched.drop(prefix, *(prefix + field for field in DOCUMENT_KEY))


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator's row filtering and ``text`` changes, preserving all other columns."""
    transformed = operator(docs.select("doc_id", "text", F.struct("*").alias("row")))
    updated_row = col("row").withField("text", col("text"))
    return transformed.select(updated_row.alias("row")).select("row.*")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Add group aggregates to each row, using salting to spread large groups across tasks.

    ``aggregations`` maps output column names to a function such as ``F.sum`` or ``F.min`` and its
    argument. Each group is salted by ``salt_by``, and only one partial aggregate per salt is
    shuffled for the final merge. Keys must not be null. ``rows`` is read twice.
    """
    n_salts = max(
        _MIN_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)).cast("int"))
    group_window = Window.partitionBy(*keys)
    salted_aggregates = (
        salted.groupBy(*keys, "salt")
        .agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregations.items()
            )
        )
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggregations.items()
            }
        )
    )
    return salted.join(salted_aggregates, [*keys, "salt"]).drop("salt")


def maybe_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``wanted``, plus a few false positives, without shuffling ``rows``.

    This is a Bloom filter for use before a join. It is broadcast as at most a million 64-bit words,
    and its false positive rate climbs beyond roughly ten million keys. Null keys never match.
    """
    return _probe_bloom_filter(rows, wanted, key).filter("maybe").drop("maybe")


def surely_not_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``maybe_among`` filters out, which can therefore bypass the join."""
    return (
        _probe_bloom_filter(rows, wanted, key).filter("maybe IS NOT TRUE").drop("maybe")
    )


def _probe_bloom_filter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    word_index = pmod(xxhash64(key), lit(_BLOOM_FILTER_WORDS)).alias("word")
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash({key}, {seed}))" for seed in range(3))
    )
    bloom_filter = wanted.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    might_contain = col(key).isNotNull() & (col("bits").bitwiseAND(bitmask) == bitmask)
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "word", "left")
    return probed.withColumn("maybe", might_contain).drop("word", "bits")
