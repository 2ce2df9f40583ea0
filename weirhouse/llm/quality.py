"""Text quality metrics and per-host boilerplate removal using native DataFrame expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from weirhouse.functions.sql import quoted
from weirhouse.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    get_unused_column_prefix,
    with_document_attributes,
    with_struct_fields,
    split_words,
)
from weirhouse.storage import materialize

SYMBOLS = "[#*$%&|<>]"

_NON_WHITE_SPACE = r"[^\x20\x09-\x0D]"
_WINDOW = 3
_N_SALTS = 64


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the original text, boilerplate detection and the cleaned text.

    A line is boilerplate for a host if the number of the host's documents containing it exceeds
    ``max_line_documents`` and their fraction exceeds ``max_line_share``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.001
    min_words_left: int = 25
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and flag which documents to keep.

    Adds the ``with_text_metrics`` columns, computed on the original text, plus ``base_failed``
    (too short or too repetitive), ``n_removed_lines``, ``n_removed_words``, ``depleted`` (too
    little text remains) and ``kept`` (neither ``base_failed`` nor ``depleted``).

    Null hosts are grouped as one host. Null text stays null and fails like empty text. Rows with
    the same id (including null) and text count as one document, and a line flagged for any of
    their hosts is removed from all of them. Text is never truncated, empty input returns no rows,
    and other columns pass through unless an output column overwrites them.
    """
    text = text_or_empty()

    def build_quality_columns(boilerplate: Column) -> dict[str, Column]:
        n_words = col("n_words")
        n_removed_words = coalesce(boilerplate["n_words"], lit(0))
        base_failed = (n_words < rules.min_words) | (
            100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        depleted = (n_removed_words > 0) & (
            (n_words - n_removed_words < rules.min_words_left)
            | (100 * n_removed_words > rules.max_removed_percent * n_words)
        )
        cleaned_text = when(
            boilerplate.isNotNull(), _remove_lines(text, boilerplate["lines"])
        )
        n_removed_lines = coalesce(array_size(boilerplate["lines"]), lit(0))
        return {
            "text": coalesce(cleaned_text, col("text").cast("string")),
            "base_failed": base_failed,
            "n_removed_lines": n_removed_lines.cast("long"),
            "n_removed_words": n_removed_words.cast("long"),
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }

    return with_document_attributes(
        with_text_metrics(docs),
        _find_boilerplate(docs, host_col, rules),
        build_quality_columns,
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add per-document text metrics. All are 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a trigram that occurs more than once in the text).
    """
    temp_col = get_unused_column_prefix(docs)
    text = text_or_empty()
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_NON_WHITE_SPACE)
    )
    words = col(temp_col)[0]
    lines = col(temp_col)[1]
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    split_docs = docs.withColumn(temp_col, array(split_words(text), non_blank_lines))
    fields = (value.cast("long").alias(field) for field, value in metrics.items())
    return with_struct_fields(split_docs, struct(*fields)).drop(temp_col)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, sorting the n-grams so duplicates are adjacent."""
    n_ngrams = size(words) - (_WINDOW - 1)
    field_names = [f"word{i}" for i in range(_WINDOW)]
    shifted = (
        F.slice(words, offset + 1, n_ngrams).alias(name)
        for offset, name in enumerate(field_names)
    )
    ngrams = sort_array(arrays_zip(*shifted, sequence(lit(1), n_ngrams).alias("start")))

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        is_duplicate = lit(True)
        for name in reversed(field_names):
            is_duplicate &= left[name] == right[name]
        positions = (
            ngram["start"] + offset
            for ngram in (left, right)
            for offset in range(_WINDOW)
        )
        return when(is_duplicate, array(*positions))

    def count_duplicate_positions(sorted_ngrams: Column) -> Column:
        pair_positions = zip_with(
            sorted_ngrams,
            F.slice(sorted_ngrams, 2, size(sorted_ngrams)),
            get_duplicate_positions,
        )
        return size(array_distinct(flatten(array_compact(pair_positions))))

    # Bind the sorted array to a lambda argument so Spark evaluates it only once.
    return when(
        n_ngrams > 1, transform(array(ngrams), count_duplicate_positions)[0]
    ).otherwise(0)


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _find_boilerplate(docs: DataFrame, host_col: str, rules: QualityRules) -> DataFrame:
    """Return boilerplate line indices (``lines``) and their total ``n_words`` per document key."""
    lines = materialize(_hash_lines(docs, host_col), "hashed-lines")
    n_documents = count_distinct(*DOCUMENT_KEY)
    exploded_salts = explode(sequence(lit(0), lit(_N_SALTS - 1))).alias("salt")
    salted_host_counts = (
        lines.groupBy("host")
        .agg(n_documents.alias("of_host"))
        .filter(col("of_host") > rules.max_line_documents)
        .select("*", exploded_salts)
    )
    non_blank_lines = lines.filter(col("n_words") > 0)
    boilerplate_hashes = (
        non_blank_lines.groupBy("host", "hash")
        .agg(n_documents.alias("with_line"))
        .filter(col("with_line") > rules.max_line_documents)
        .withColumn("salt", pmod(F.hash("hash"), lit(_N_SALTS)))
        .join(salted_host_counts, ["host", "salt"])
        .filter(col("with_line") > rules.max_line_share * col("of_host"))
        .select("host", "hash")
    )
    # Both sides are materialized, so Spark's skew join handling can split very common lines
    # across tasks.
    return (
        non_blank_lines.join(
            materialize(boilerplate_hashes, "boilerplate"), ["host", "hash"]
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("number", "n_words")).alias("found"))
        .select(
            *DOCUMENT_KEY,
            col("found.number").alias("lines"),
            aggregate("found.n_words", lit(0), lambda acc, x: acc + x).alias("n_words"),
        )
    )


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Return one narrow row per line, with a hash that ignores case, spacing and numeric values."""
    host_hash = xxhash64(col(quoted(host_col)).cast("string")).alias("host")
    normalised = regexp_replace(lower("line"), "[0-9]+", "0")
    return (
        docs.select(
            *document_key(), host_hash, split(text_or_empty(), "\n").alias("lines")
        )
        .select(*DOCUMENT_KEY, "host", posexplode("lines").alias("number", "line"))
        .withColumn("words", split_words(normalised))
        .withColumns({"hash": xxhash64("words"), "n_words": size("words")})
        .drop("line", "words")
    )
