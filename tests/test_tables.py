"""Tests for table contents after writes, replays, failures, restarts and drops."""

import random
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    raise_error,
    when,
)

from tests.compare import assert_rows_equal, collect_sorted_rows
from weirhouse import Workspace, scratch_scope, storage
from weirhouse.operators.merging import merge
from weirhouse.settings import SettingsError
from weirhouse.sinks.compaction import compact
from weirhouse.sinks.logs import DELETED_COLUMN
from weirhouse.sinks.transactional import MergeTable
from weirhouse.storage import (
    CHECKPOINT_DIR_KEY,
    Folder,
    materialize,
    create_scratch_folder,
)

TOTALS_SCHEMA = "id string, total double"
CHANGES_SCHEMA = f"{TOTALS_SCHEMA}, {DELETED_COLUMN} boolean"

TABLE_FACTORIES = {
    "snapshot": lambda workspace: workspace.snapshot_table("totals", TOTALS_SCHEMA),
    "log": lambda workspace: workspace.batch_log("totals", TOTALS_SCHEMA),
    "keyed": lambda workspace: workspace.keyed_table("totals", TOTALS_SCHEMA, ["id"]),
}
parametrize_table_types = pytest.mark.parametrize(
    "declare", TABLE_FACTORIES.values(), ids=TABLE_FACTORIES
)


def local_path(folder: Folder) -> Path:
    return Path(urlparse(folder.uri).path)


def reopen_with_new_database(workspace: Workspace) -> Workspace:
    """Reopen the workspace root under a new database name, with no tables in the catalog."""
    return Workspace(workspace.spark, workspace.root.path, f"{workspace.database}_next")


def make_df_with_failing_task(spark):
    total = when(col("id") < 7, 1.0).otherwise(raise_error("this task is broken"))
    one_row_per_task_df = spark.range(0, 8, numPartitions=8)
    return one_row_per_task_df.select(col("id").cast("string"), total.alias("total"))


@parametrize_table_types
def test_batch_writes_are_idempotent(workspace, frame, declare):
    table = declare(workspace)
    assert_rows_equal(table.read(), [])
    table.write(frame([("a", 1.0)], TOTALS_SCHEMA), batch_id=3)

    reopened_table = declare(reopen_with_new_database(workspace))
    reopened_table.write(frame([("replayed", 1.0)], TOTALS_SCHEMA), batch_id=3)
    assert_rows_equal(
        workspace.spark.sql(f"SELECT id, total FROM {reopened_table.sql_name}"),
        [("a", 1.0)],
    )
    with pytest.raises(ValueError, match="reset all tables"):
        reopened_table.write(frame([], TOTALS_SCHEMA), batch_id=0)


@parametrize_table_types
def test_failed_write_leaves_table_unchanged(spark, workspace, frame, declare):
    table = declare(workspace)
    table.write(frame([("a", 1.0)], TOTALS_SCHEMA), batch_id=0)
    with pytest.raises(SparkRuntimeException, match="this task is broken"):
        table.write(make_df_with_failing_task(spark), batch_id=1)
    assert_rows_equal(table.read(), [("a", 1.0)])

    reopened_table = declare(reopen_with_new_database(workspace))
    assert_rows_equal(reopened_table.read(), [("a", 1.0)])
    reopened_table.write(frame([("b", 2.0)], TOTALS_SCHEMA), batch_id=1)
    assert ("b", 2.0) in collect_sorted_rows(reopened_table.read())


@parametrize_table_types
def test_drop_removes_rows_and_checkpoint(workspace, frame, declare):
    table = declare(workspace)
    table.drop()
    table.write(frame([("a", 1.0)], TOTALS_SCHEMA), batch_id=5)
    old_checkpoint = table.checkpoint.make()

    table.drop()
    assert not workspace.spark.catalog.tableExists(table.sql_name)
    assert not old_checkpoint.exists() and not table.checkpoint.exists()
    table.write(frame([("b", 2.0)], TOTALS_SCHEMA), batch_id=0)
    assert_rows_equal(table.read(), [("b", 2.0)])


def test_drop_orphans_previous_run_files_without_deleting_them(spark, frame, tmp_path):
    previous_data_dir = tmp_path / "totals" / "generation-0" / "data"
    frame([("a", 1.0)], TOTALS_SCHEMA).write.parquet(str(previous_data_dir))
    table = Workspace(spark, str(tmp_path), "earlier_run").append_table(
        "totals", TOTALS_SCHEMA
    )
    assert_rows_equal(table.read(), [("a", 1.0)])

    table.drop()
    assert_rows_equal(table.read(), [])
    assert_rows_equal(spark.read.parquet(str(previous_data_dir)), [("a", 1.0)])
    assert list(map(local_path, table.leftovers())) == [previous_data_dir.parent]


def test_leftovers_lists_expired_versions_from_previous_runs(
    workspace, frame, monkeypatch
):
    for batch_id in range(4):
        monkeypatch.setattr(storage, "_made_in_this_run", set())
        run_workspace = Workspace(
            workspace.spark, workspace.root.path, workspace.database
        )
        table = run_workspace.snapshot_table(
            "totals", TOTALS_SCHEMA, keep=2, keep_for=timedelta(0)
        )
        table.write(frame([("a", 1.0)], TOTALS_SCHEMA), batch_id)
    version_dirs = sorted(local_path(table.data).glob("v*"))
    assert (
        len(version_dirs) == 4
        and list(map(local_path, table.leftovers())) == version_dirs[:2]
    )


@parametrize_table_types
def test_reader_does_not_reregister_table_in_catalog(
    workspace, frame, declare, monkeypatch
):
    declare(workspace).write(frame([("a", 1.0)], TOTALS_SCHEMA))
    reader = declare(
        Workspace(workspace.spark, workspace.root.path, workspace.database)
    )
    monkeypatch.setattr(reader, "_register", pytest.fail)
    assert_rows_equal(reader.read(), [("a", 1.0)])


@pytest.mark.parametrize(
    "keep_for, n_stored", [(timedelta(0), 2), (timedelta(hours=1), 3)]
)
def test_reads_are_snapshot_isolated_and_old_snapshots_expire(
    workspace, frame, keep_for, n_stored
):
    table = workspace.snapshot_table("totals", TOTALS_SCHEMA, keep=2, keep_for=keep_for)
    for batch_id in range(3):
        before_df = table.read()
        table.write(frame([("a", float(batch_id))], TOTALS_SCHEMA), batch_id)
    assert_rows_equal(before_df, [("a", 1.0)])
    assert_rows_equal(table.read(), [("a", 2.0)])
    assert len(list(local_path(table.data).glob("*/_SUCCESS"))) == n_stored


def test_merge_with_duplicate_keys_leaves_target_unchanged(workspace, frame):
    table = workspace.snapshot_table("totals", TOTALS_SCHEMA)
    table.write(frame([("a", 1.0)], TOTALS_SCHEMA))
    with pytest.raises(SparkRuntimeException, match="holds a key twice"):
        table.write(
            merge(table.read(), frame([("a", 2.0), ("a", 3.0)], TOTALS_SCHEMA), ["id"])
        )
    assert_rows_equal(table.read(), [("a", 1.0)])


def test_keyed_table_behaves_like_dict_across_compactions(workspace, frame):
    def declare(workspace):
        return workspace.keyed_table("totals", TOTALS_SCHEMA, ["id"], fold_after=3)

    table = declare(workspace)
    rng = random.Random(1)
    expected = {}
    for batch_id in range(8):
        keys = rng.sample(["a", "A", "a ", "", "b", None], k=rng.randint(0, 4))
        changes = [
            (key, rng.choice([None, float(batch_id)]), rng.random() < 0.3)
            for key in keys
        ]
        for key, total, deleted in changes:
            expected[key] = total
            if deleted:
                del expected[key]
        table.write(frame(changes, CHANGES_SCHEMA), batch_id)
        assert_rows_equal(table.read(), list(expected.items()))

    assert table.log().select("_version").distinct().count() <= 3
    assert_rows_equal(
        declare(reopen_with_new_database(workspace)).read(), list(expected.items())
    )


def test_sums_survive_compaction_and_zero_count_keys_are_removed(workspace, frame):
    schema = "id string, n bigint, total double"
    derived_columns = {"twice": "2 * total"}
    table = workspace.summed_table(
        "sums", schema, ["id"], count="n", derived=derived_columns, fold_after=2
    )
    increments = [
        ("a", 1, 1.0),
        (None, 1, 2.0),
        (None, 0, 4.0),
        ("a", -1, -1.0),
        (None, 1, None),
    ]
    for batch_id, increment in enumerate(increments):
        table.write(frame([increment], schema), batch_id)
    assert_rows_equal(table.read(), [(None, 2, 12.0)])


@pytest.mark.parametrize(
    "keep_for, n_stored", [(timedelta(0), 4), (timedelta(hours=1), 8)]
)
def test_reads_survive_compaction_and_compacted_writes_expire(
    workspace, frame, keep_for, n_stored
):
    table = workspace.keyed_table(
        "totals", TOTALS_SCHEMA, ["id"], fold_after=2, keep_for=keep_for
    )
    for batch_id in range(5):
        before_df = table.read()
        table.write(frame([(str(batch_id), 1.0)], TOTALS_SCHEMA), batch_id)
        assert before_df.count() == batch_id
    assert len(list(local_path(table.data).glob("*/_SUCCESS"))) == n_stored


def test_compacting_small_changes_does_not_rewrite_large_base(spark, workspace, frame):
    table = workspace.keyed_table(
        "totals", TOTALS_SCHEMA, ["id"], fold_after=3, keep_for=timedelta(0)
    )
    table.write(spark.range(50_000).selectExpr("string(id)", "1d AS total"))
    (base_version_dir,) = local_path(table.data).iterdir()
    for batch_id in range(5):
        table.write(
            frame([(str(batch_id), None, True), ("x", 0.5, False)], CHANGES_SCHEMA),
            batch_id,
        )

    assert (
        base_version_dir.exists()
        and table.log().select("_version").distinct().count() == 3
    )
    assert_rows_equal(
        table.read().selectExpr("count(*)", "sum(total)"), [(49_996, 49_995.5)]
    )


def test_append_log_keeps_each_row_exactly_once_across_compactions(workspace, frame):
    def declare(workspace):
        return workspace.batch_log("totals", TOTALS_SCHEMA, fold_after=4)

    table = declare(workspace)
    rows = [("a", float(i // 2)) for i in range(10)]
    for batch_id, row in enumerate(rows):
        table.write(frame([row], TOTALS_SCHEMA), batch_id)
    assert_rows_equal(table.last_write(), rows[-1:])
    assert table.log().select("_version").distinct().count() <= 4
    for reader in (table, declare(reopen_with_new_database(workspace))):
        assert_rows_equal(reader.read(), rows)


def test_last_write_ignores_compaction_before_failed_write(spark, workspace, frame):
    table = workspace.batch_log("totals", TOTALS_SCHEMA, fold_after=2)
    for batch_id in range(2):
        table.write(frame([("a", float(batch_id))], TOTALS_SCHEMA), batch_id)
    with pytest.raises(SparkRuntimeException, match="this task is broken"):
        table.write(make_df_with_failing_task(spark), batch_id=2)
    assert_rows_equal(table.last_write(), [("a", 1.0)])


@pytest.mark.parametrize("fold_after", [None, 2])
def test_null_keys_accumulate_without_null_safe_equality(workspace, frame, fold_after):
    table = workspace.keyed_table(
        "totals", TOTALS_SCHEMA, ["id"], null_safe=False, fold_after=fold_after
    )
    for batch_id in range(3):
        table.write(
            frame([("a", float(batch_id)), (None, float(batch_id))], TOTALS_SCHEMA),
            batch_id,
        )
    assert_rows_equal(table.read(), [("a", 2.0), (None, 0.0), (None, 1.0), (None, 2.0)])


def test_change_feed_reports_change_type_for_each_write(workspace, frame):
    table = workspace.keyed_table("totals", TOTALS_SCHEMA, ["id"])
    writes = [(None, False), (2.0, False), (None, True), (4.0, False)]
    for batch_id, (total, deleted) in enumerate(writes):
        table.write(frame([(None, total, deleted)], CHANGES_SCHEMA), batch_id)
    expected = [
        (0, "insert", None),
        (1, "update", None),
        (2, "delete", 2.0),
        (3, "insert", None),
    ]
    assert_rows_equal(
        table.changes().select("_version", "change", "previous.total"), expected
    )


def test_create_if_missing_preserves_rows_inserted_via_sql(spark, workspace, frame):
    table = workspace.raw_table("raw")
    table.create_if_missing()
    spark.sql(
        f"INSERT INTO {table.sql_name} VALUES (?, ?)", args=["k", "it's \\ a\nvalue"]
    )
    table.create_if_missing()
    table.append(frame([("", None)], "value string, key string"))
    assert_rows_equal(table.read(), [("k", "it's \\ a\nvalue"), (None, "")])


def test_replacing_a_partition_leaves_the_others_untouched(workspace, frame):
    table = workspace.partitioned_table("totals", TOTALS_SCHEMA, by=["id"])
    table.replace_partitions(frame([("a", 1.0), ("a", 2.0), ("b", 3.0)], TOTALS_SCHEMA))
    partition_b_files = set(local_path(table.data).glob("id=b/*"))
    table.replace_partitions(frame([("a", 4.0)], TOTALS_SCHEMA))
    assert_rows_equal(table.read(), [("a", 4.0), ("b", 3.0)])
    assert set(local_path(table.data).glob("id=b/*")) == partition_b_files


def test_compaction_splits_large_period_into_multiple_files(spark, workspace):
    table = workspace.snapshot_table("rows", "month int")
    month = (col("id") % 10 == 0).cast("int").alias("month")
    table.write(spark.range(0, 1000, numPartitions=20).select(month))
    compact(table.read(), table, col("month"), rows_per_file=200)

    counts_df = (
        table.read()
        .groupBy("month")
        .agg(count("*"), count_distinct("_metadata.file_path"))
    )
    (_, large_row_count, large_file_count), small_month_stats = collect_sorted_rows(
        counts_df
    )
    assert (large_row_count, small_month_stats) == (900, (1, 100, 1))
    assert 2 <= large_file_count <= 5


def test_interrupted_compaction_keeps_each_row_exactly_once(
    spark, workspace, monkeypatch
):
    table = workspace.snapshot_table("rows", "id bigint")
    table.write(spark.range(0, 40, numPartitions=4))
    write_grouped = table.write_grouped

    def fail_mid_write(df, group):
        assertion_filter = assert_true(
            monotonically_increasing_id() % 64 != 9, "interrupted"
        ).isNull()
        write_grouped(df.filter(assertion_filter), group)

    monkeypatch.setattr(table, "write_grouped", fail_mid_write)
    with pytest.raises(SparkRuntimeException, match="interrupted"):
        compact(table.read(), table, col("id") % 2)
    reopened_table = reopen_with_new_database(workspace).snapshot_table(
        "rows", "id bigint"
    )
    assert_rows_equal(reopened_table.read(), list(zip(range(40))))


@pytest.mark.parametrize("null_safe, equals", [(True, "<=>"), (False, "=")])
def test_transactional_format_upserts_with_merge_statement(
    spark, tmp_path, null_safe, equals
):
    workspace = Workspace(
        spark, str(tmp_path), f"delta_{null_safe}", table_format="delta"
    )
    table = workspace.upserted_table("totals", TOTALS_SCHEMA, ["id"], null_safe)
    assert isinstance(table, MergeTable)
    assert workspace.replaced_table("whole", TOTALS_SCHEMA).output_mode == "complete"

    statement = table.merge_statement("changes")
    assert f"stored.`id` {equals} fresh.`id`" in statement
    assert "MergeIntoTable" in spark.sql(f"EXPLAIN EXTENDED {statement}").first().plan


def test_workspace_rejects_database_it_does_not_own(spark, tmp_path):
    with pytest.raises(SettingsError, match="belongs to"):
        Workspace(spark, str(tmp_path), "default")


def test_rejects_conflicting_table_declarations(workspace):
    assert workspace.batch_log("totals", TOTALS_SCHEMA) is workspace.batch_log(
        "totals", TOTALS_SCHEMA
    )
    with pytest.raises(ValueError, match="already declared"):
        workspace.snapshot_table("totals", TOTALS_SCHEMA)


def test_scratch_workspace_uses_checkpoint_dir_and_is_removed_on_scope_exit(
    spark, frame
):
    outer_scope_df = materialize(frame([("a", 1.0)], TOTALS_SCHEMA), "test")
    with scratch_scope():
        workspace = Workspace.scratch(spark)
        workspace.snapshot_table("totals", TOTALS_SCHEMA).write(outer_scope_df)
        assert local_path(workspace.root).is_relative_to(
            spark.conf.get(CHECKPOINT_DIR_KEY)
        )
    assert not workspace.root.exists() and not spark.catalog.databaseExists(
        workspace.database
    )
    assert_rows_equal(outer_scope_df, [("a", 1.0)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_discard_does_not_delete_preexisting_folder(spark, tmp_path):
    assert not Folder(spark, str(tmp_path)).make().discard()
    assert tmp_path.exists()
