"""Reports that run each operator on a full recorded corpus, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
Reports return digests instead of full text so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha1,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from weirhouse.llm.domains import DomainModel, fit_domains
from weirhouse.llm.embedding_dedup import dedup_embeddings
from weirhouse.llm.frames import text_or_empty, split_words
from weirhouse.llm.jaccard_join import jaccard_join
from weirhouse.llm.language import fit_languages, identify_languages
from weirhouse.llm.line_dedup import dedup_lines
from weirhouse.llm.mixing import MixtureConfig, with_mixing_rates
from weirhouse.llm.packing import pack_documents
from weirhouse.llm.pii import detect_pii
from weirhouse.llm.quality import apply_quality_rules
from weirhouse.llm.substring_dedup import dedup_substrings
from weirhouse.llm.warc import read_warc, write_warc
from weirhouse.operators.parallelism import repartition_if_small
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.storage import create_scratch_folder

# Target mixture: high-quality text by language, plus a small share of noise. Less common languages
# are upweighted relative to a web crawl.
DOMAIN_WEIGHTS = {"en": 0.53, "de": 0.16, "fr": 0.16, "es": 0.11, "noise": 0.04}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to use all cores."""
    return repartition_if_small(
        open_recorded_source(spark, data_dir, "documents").read(), "doc_id"
    )


def fit_corpus_domains(docs: DataFrame, data_dir: str) -> DomainModel:
    """Fit a domain model from ``labels``.

    High-quality documents use their language as the domain; low-quality documents use ``noise``.
    """
    labels = (
        open_recorded_source(docs.sparkSession, data_dir, "labels")
        .read()
        .select("doc_id", "quality")
    )
    quality = col("quality")
    domain = when(quality == 1, col("lang")).when(quality == 0, "noise").alias("domain")
    labelled = docs.select("doc_id", "lang").join(labels.distinct(), "doc_id")
    return fit_domains(docs, labelled.select("doc_id", domain), list(DOMAIN_WEIGHTS))


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's token ids and move ``ids`` to the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by five or more documents and report line counts and text digests."""
    deduplicated = dedup_lines(read_documents(spark, data_dir))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, per-source boilerplate counts and quality flags."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the placement of each document piece in packed sequences of 1024 tokens."""
    return with_piece_checksums(pack_documents(read_documents(spark, data_dir))).drop(
        "ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word substrings and report word counts and text digests."""
    deduplicated = dedup_substrings(read_documents(spark, data_dir))
    digest = sha2(concat_ws(" ", split_words(text_or_empty())), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's class and links at a Jaccard threshold of 0.8 on 5-word shingles."""
    return jaccard_join(read_documents(spark, data_dir))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's connected component and links within its label (cosine threshold 0.98)."""
    return dedup_embeddings(open_recorded_source(spark, data_dir, "embeddings").read())


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document sampling rates needed to match ``DOMAIN_WEIGHTS``."""
    docs = read_documents(spark, data_dir)
    docs_with_rates = with_mixing_rates(
        docs, fit_corpus_domains(docs, data_dir), MixtureConfig(DOMAIN_WEIGHTS)
    )
    posteriors = (
        coalesce(col("posteriors")[domain], lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    return docs_with_rates.select(
        "doc_id", "source", "n_tokens", "domain", "rate", "n_copies", *posteriors
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span["base"])
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    is_accepted = (~col("rejected")).alias("kept")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", is_accepted
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and report how each page was stored."""
    folder = create_scratch_folder(spark, "warc").path
    write_warc(open_recorded_source(spark, data_dir, "pages").read(), folder)
    headers = col("headers")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, folder, split_bytes=4 << 20).select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        coalesce(sha1("payload"), declared_digest).alias("payload_digest"),
        "record_type",
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    )
