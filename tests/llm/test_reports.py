"""Tests for the reports and the pipeline on a recorded corpus, edge-case rows and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    kept_own_columns,
    generate_text,
    with_conflicting_columns,
)
from weirhouse.llm import duckdb_sql, reports
from weirhouse.storage import materialize

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
REPORTS_WITH_SQL = {
    reports.shared_lines: duckdb_sql.SHARED_LINES,
    reports.repeated_passages: duckdb_sql.REPEATED_PASSAGES,
    reports.archived_pages: duckdb_sql.ARCHIVED_PAGES,
}
REPORTS_WITHOUT_SQL = [
    corpus_pipeline.run,
    reports.document_quality,
    reports.packed_pieces,
    reports.similar_documents,
    reports.similar_embeddings,
    reports.mixing_rates,
    reports.personal_data,
    reports.predicted_languages,
]


@pytest.mark.parametrize("report", REPORTS_WITH_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, data_root, report):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(report(spark, data_dir), REPORTS_WITH_SQL[report], data_dir)


def test_empty_tables_produce_empty_reports(spark, frame, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        frame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda report: report(spark, str(tmp_path)).collect(),
            [*REPORTS_WITHOUT_SQL, *REPORTS_WITH_SQL],
        )
        assert not any(results)


def test_language_id_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = reports.predicted_languages(spark, data_dir).filter("held_out")
    rows = predictions.join(reports.read_documents(spark, data_dir), "doc_id").collect()
    assert len(rows) > 200 and sum(
        row.lang_pred == row.lang for row in rows
    ) > 0.97 * len(rows)
    assert sum(row.kept for row in rows) > 0.97 * len(rows)


def test_every_stage_transforms_edge_case_corpus(spark, documents, frame, tmp_path):
    footer = generate_text(0, 15)
    languages = enumerate(20 * ["en", "en", "de", "fr"], 100)
    rows = [
        (doc_id, f"{generate_text(doc_id, 150, lang)}\n{footer}", lang)
        for doc_id, lang in languages
    ]
    edge_case_rows = [
        rows[0],
        (200, apply_random_edits(rows[1][1], 1, 1)),
        (201, generate_text(1, 99, "ru")),
    ]
    labels = [(doc_id, 1, None) for doc_id in range(100, 180)] + [
        (100, 1, 0),
        (None, 0, 0),
        (4, None, 1),
    ]
    frame(labels, TABLE_SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = documents(
        [
            *EDGE_CASE_TEXTS,
            *rows,
            *edge_case_rows,
            (None, generate_text(2, 99)),
            (202, generate_text(3, 50_000)),
        ]
    )
    docs = input_docs = with_conflicting_columns(
        docs, "score", "rejected", "n_lines", "n_copies", "ids"
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        results.append(docs.collect())
    filtered, _, deduped, mixed, packed = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    assert all(map(kept_own_columns, results[:-1]))
    assert set(filtered) >= {None, 200, 202, *range(100, 180)} and not set(filtered) & {
        0,
        1,
        2,
        5,
        201,
    }
    assert [row.doc_id for row in results[1] if footer in row.text] == [200]
    assert len(results[1]) == len(results[0])
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert filtered - deduped == {100: 1, 200: 1}
    assert Counter() < mixed < deduped and set(packed) == set(mixed)
