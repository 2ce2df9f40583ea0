"""Pipeline from raw documents to packed training sequences, materializing each stage's output.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus
tables. All stages but the last preserve their input columns, whatever their names, and modify only
``text`` and ``n_chars``. Texts are never truncated, and empty input produces empty output. Each
stage's operator defines how nulls, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from weirhouse.llm.frames import apply_preserving_columns
from weirhouse.llm.jaccard_join import drop_near_duplicates
from weirhouse.llm.language import fit_languages, identify_languages
from weirhouse.llm.line_dedup import dedup_lines
from weirhouse.llm.mixing import MixtureConfig, sample_mixture
from weirhouse.llm.packing import assemble_sequences, pack_documents
from weirhouse.llm.reports import (
    DOMAIN_WEIGHTS,
    fit_corpus_domains,
    read_documents,
    with_piece_checksums,
)
from weirhouse.storage import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' ``lang`` labels and drop the texts it rejects.

    Texts that are null or contain no letters are also dropped. A null ``lang`` does not cause a
    row to be dropped, and is left null.
    """
    model = fit_languages(docs)
    return apply_preserving_columns(
        docs, lambda df: identify_languages(df, model).filter("NOT rejected")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines, keeping each in one document, and recompute ``n_chars``.

    Rows are retained even if all their lines are removed. Mixing never samples those empty texts.
    """
    return apply_preserving_columns(docs, dedup_lines).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample without replacement that matches the target domain weights."""
    mixture = MixtureConfig(DOMAIN_WEIGHTS, max_rate=1.0)
    return sample_mixture(docs, fit_corpus_domains(docs, sf_dir), mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return pieces with their positions in 1024-token sequences."""
    return with_piece_checksums(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each reads the previous stage's Parquet output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = create_scratch_folder(spark, name).path
        with scratch_scope():
            (result := stage(spark, docs, sf_dir)).write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs


def main() -> None:
    """Pack a corpus using the Spark session configured by ``spark-submit``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the sequences as Parquet")
    args = parser.parse_args()
    with scratch_scope():
        pieces = run(SparkSession.builder.getOrCreate(), args.data_dir)
        assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
