"""Tests for CSV files stored in directories or packed into a table with one row per file."""

import os
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from weirhouse.plans.numbers.doubling import (
    INTEGER_SCHEMA,
    DoublingJob,
    incremental_doubling_job,
)
from weirhouse.plans.numbers.quality import validate_lines
from weirhouse.session import overridden
from weirhouse.settings import SettingsError
from weirhouse.sinks.csv import read_written_csv, read_written_csv_in_order, write_csv
from weirhouse.sources.csv import CsvFileSource, parse_csv_lines
from weirhouse.sources.files import read_whole_files

HEADER = "id,existing_column\n"

# Synthetic test data, intentionally malformed.
DIRTY_FILE = f'\n{HEADER}1,"2"\r\n\n3\n4,5,6\n{HEADER}7,1.5\n,\n8,3000000000'
DIRTY_ROWS = [
    (1, 2),
    (3, None),
    (4, 5),
    (None, None),
    (7, None),
    (None, None),
    (8, 3_000_000_000),
]


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def config(landing, tmp_path):
    return {
        "source_path": f"{landing}/data*.csv",
        "destination_path": str(tmp_path / "doubled"),
    }


def test_job_doubles_matching_files_and_overwrites_output(spark, landing, config):
    (landing / "data1.csv").write_text(f"{HEADER}1,10\n2,\n")
    (landing / "other.csv").write_text(f"{HEADER}9,90\n")
    job = DoublingJob.from_config(spark, config)
    assert job.read().dtypes == [("id", "int"), ("existing_column", "int")]
    assert_rows_equal(job.run(), [(1, 10, 20), (2, None, None)])

    (landing / "data2.csv").write_text(f"{HEADER}3,2147483647\n")
    assert_rows_equal(
        job.run(), [(1, 10, 20), (2, None, None), (3, 2**31 - 1, 2**32 - 2)]
    )


@pytest.mark.parametrize("missing", ["source_path", "destination_path"])
def test_missing_setting_raises_before_writing(spark, config, missing):
    with pytest.raises(SettingsError, match=f"{missing} is missing"):
        DoublingJob.from_config(spark, config | {missing: ""}).run()
    assert not Path(config["destination_path"]).exists()


def test_job_rejects_destination_containing_source(spark, landing, config):
    (landing / "data1.csv").write_text(f"{HEADER}1,10\n")
    with pytest.raises(SettingsError, match="holds the source"):
        DoublingJob.from_config(
            spark, config | {"destination_path": str(landing)}
        ).run()
    assert (landing / "data1.csv").exists()


def test_doubling_raises_on_bigint_overflow(spark, landing, config):
    (landing / "data1.csv").write_text(f"{HEADER}1,{2**62}\n")
    with pytest.raises(SparkRuntimeException, match="overflows"):
        DoublingJob.from_config(spark, config).run()


def test_packed_and_directory_sources_return_same_rows(
    spark, landing, config, tmp_path
):
    (landing / "data1.csv").write_text(DIRTY_FILE)
    read_whole_files(spark, str(landing)).write.parquet(str(tmp_path / "packed"))
    directory_config = config | {"schema": INTEGER_SCHEMA}
    packed_config = directory_config | {
        "source_path": "data*.csv",
        "packed_in": str(tmp_path / "packed"),
    }
    for job_config in (directory_config, packed_config):
        assert_rows_equal(DoublingJob.from_config(spark, job_config).read(), DIRTY_ROWS)


def test_packed_files_are_scanned_once(spark, data_root, capsys):
    files_df = spark.read.parquet(str(data_root / "sf0.001" / "number_files.parquet"))
    parse_csv_lines(files_df, ["id", "value"]).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_every_line_is_either_parsed_or_quarantined(workspace, frame):
    files_df = frame([("a.csv", DIRTY_FILE)], "file_name string, content string")
    valid_table, quarantine_table = validate_lines(workspace, files_df)
    assert_rows_equal(
        valid_table.read().drop("file_name"), [(1, 2), (None, None), (8, 3_000_000_000)]
    )
    expected_reasons = [
        (5, "field_count"),
        (6, "field_count"),
        (7, "bad_id"),
        (8, "bad_value"),
    ]
    assert_rows_equal(
        quarantine_table.read().select("line_no", "reason"), expected_reasons
    )


def test_incremental_job_processes_only_new_files(spark, workspace, landing):
    source = CsvFileSource(
        spark, f"{landing}/data*.csv", INTEGER_SCHEMA, with_file_name=True
    )
    job = incremental_doubling_job(workspace, source)
    file_names = ["data1.csv", "data 1+%.csv", "data\n2.csv"]
    for name in file_names:
        (landing / name).write_text(f"{HEADER}1,10\n")
        job.catch_up()
    assert_rows_equal(job.run(), [(name, 1, 10, 20) for name in file_names])


def test_incremental_job_processes_new_file_with_old_mtime(spark, workspace, landing):
    source = CsvFileSource(spark, str(landing), INTEGER_SCHEMA, with_file_name=True)
    job = incremental_doubling_job(workspace, source)
    (landing / "new.csv").write_text(f"{HEADER}1,10\n")
    job.catch_up()
    (landing / "restored.csv").write_text(f"{HEADER}2,20\n")
    os.utime(landing / "restored.csv", (10**9, 10**9))
    assert job.run().count() == 2


def test_csv_round_trip_preserves_text(spark, frame, tmp_path):
    rows = [(1, ' a, "b" \\'), (2, "two\nlines"), (3, "\U0001f600"), (None, None)]
    schema = "id int, text string"
    write_csv(frame(rows, schema), str(tmp_path / "out"))
    assert_rows_equal(
        read_written_csv(spark, str(tmp_path / "out"), schema, multi_line=True), rows
    )


def test_row_positions_are_sequential_across_files_and_splits(spark, tmp_path):
    write_csv(spark.range(1, 3001, numPartitions=12), str(tmp_path / "out"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_df = read_written_csv_in_order(
            spark, str(tmp_path / "out"), "id bigint"
        )
        assert numbered_df.filter(col("position") == col("id")).count() == 3000
