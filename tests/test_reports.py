"""Compare each report with its DuckDB reference query on recorded, edge-case and empty datasets.

Streams read the edge-case dataset one file per micro-batch, so rows arrive out of order. Spark
overhead dominates small batches, so the selected reports run concurrently in a small thread pool,
each in its own SparkSession.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.reports import REPORTS_WITH_SQL, COLUMNS_NOT_IN_SQL
from weirhouse import scratch_scope
from weirhouse.sources.base import MAX_BATCH_BYTES_KEY


@pytest.fixture(scope="module")
def results(request, spark, data_root, odd_history, empty_history):
    data_dirs = {
        "recorded": str(data_root / "sf0.01"),
        "odd": odd_history,
        "empty": empty_history,
    }

    def run_report(report, dataset: str) -> tuple:
        session = spark.newSession()
        data_dir = data_dirs[dataset]
        if dataset == "odd":
            session.conf.set(MAX_BATCH_BYTES_KEY, "1")
        with scratch_scope():
            result_df = report(session, data_dir)
            assert not session.streams.active
            return result_df.toArrow(), data_dir

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["report"], test.callspec.params["rows"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_report, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", REPORTS_WITH_SQL, ids=lambda report: report.__name__)
@pytest.mark.parametrize("rows", ["recorded", "odd", "empty"])
def test_report_matches_reference_sql(results, report, rows):
    result, data_dir = results[report, rows].result(timeout=600)
    assert_matches_sql(
        result, REPORTS_WITH_SQL[report], data_dir, COLUMNS_NOT_IN_SQL.get(report, ())
    )
