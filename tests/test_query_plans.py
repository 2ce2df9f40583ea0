"""Check the physical plans of batch jobs for properties that determine scalability."""

import re

import pytest

from weirhouse.plans.invoices.ingestion import recorded_topic, to_bronze
from weirhouse.plans.reports import REPORTS
from weirhouse.plans.runs import with_null_keys
from weirhouse.plans.sensors.feed import recorded_sensors
from weirhouse.session import overridden


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Return a function that gets a report's physical plan with auto-broadcast joins disabled."""

    def explain(name: str) -> str:
        report_df = REPORTS[name](spark, str(data_root / "sf0.001"))
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with overridden(spark, settings):
            report_df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["invoice_topic_batch_read", "invoice_decode_batch", "trade_decode_sides"]
)
def test_decoding_avoids_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "trade_type_totals",
        "broker_net_position",
        "top_brokers_per_window",
        "sensor_spike_alerts",
    ],
)
def test_payload_is_parsed_once_and_partially_aggregated_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    plan_above_scan = plan[: plan.index("FileScan")]
    assert "partial_" in plan_above_scan.rpartition("Exchange")[2]


def test_scan_pushes_down_topic_filter_and_prunes_columns(plan_of):
    plan = plan_of("invoice_decode_batch")
    assert "EqualTo(topic,invoices)" in plan and "msg_offset" not in plan


def test_archive_scan_prunes_unused_nested_fields(plan_of):
    assert "msg_value:struct<customer_id:string,amount:double>" in plan_of(
        "customer_running_total"
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_running_total",
        "invoice_due_ageing",
        "billed_customers_approx",
        "invoice_delivery_reconcile",
        "topic_partition_audit",
        "csv_infer_types",
        "sensor_spike_alerts",
        "hot_keys_approx",
    ],
)
def test_jobs_with_skewed_keys_avoid_joins(plan_of, name):
    assert not re.search("Join|Cartesian|Broadcast", plan_of(name))


def test_stream_is_not_repartitioned_based_on_source_size(spark, data_root):
    stream_df = to_bronze(
        recorded_topic(spark, str(data_root / "sf0.01")).read_stream()
    )
    assert "Repartition" not in stream_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize(
    "name, unused", [("hot_keys_approx", "Amount"), ("trade_type_totals", "BrokerCode")]
)
def test_unused_payload_fields_are_not_parsed(plan_of, name, unused):
    assert unused not in plan_of(name)


def test_replay_with_null_keys_prunes_key_column(spark, data_root):
    messages_df = with_null_keys(
        recorded_sensors(spark, str(data_root / "sf0.001")).read()
    )
    plan = messages_df._jdf.queryExecution().executedPlan().toString()
    assert "msg_value" in plan and "msg_key" not in plan


def test_running_totals_are_partitioned_into_hourly_blocks(plan_of):
    assert re.search(r"\b3600(000000)?\b", plan_of("customer_running_total"))
