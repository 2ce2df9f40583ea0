"""Tests for folder-backed topics and Kafka connector options and messages. No broker is needed."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, udf
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.compare import assert_rows_equal
from weirhouse import StreamGroup, StreamJob
from weirhouse.plans.invoices.log import preview_messages
from weirhouse.plans.invoices.publishing import (
    PublishResult,
    publish_files,
    reconcile_delivery,
    rejected_files_table,
)
from weirhouse.plans.invoices.transfer import confirm_delivery, transfer_messages
from weirhouse.settings import SettingsError, parse_section, load_settings
from weirhouse.sources.topics import TopicSettings, open_topic

# Dummy broker address and credentials, used only in tests.
SECRET = "not-a-real-secret"
REMOTE_SETTINGS = {
    "bootstrap_servers": "broker.invalid:9092",
    "username": "tester",
    "password": SECRET,
}

KEY_VALUE_SCHEMA = "key string, value string"
FILES_SCHEMA = "file_name string, content string"


@pytest.fixture
def topic(spark, tmp_path):
    return open_topic(spark, TopicSettings(folder=str(tmp_path / "log")))


@pytest.fixture
def kafka(spark, tmp_path, monkeypatch):
    """Return a Kafka topic whose fake connector echoes its options as rows and records writes."""
    outbox_path = str(tmp_path / "outbox.json")

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield from self.options.items()

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.messages = list(options.items())

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return iter(self.messages[start["offset"] :]), {
                "offset": len(self.messages)
            }

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            messages = [[bytes(field).decode() for field in row] for row in rows]
            Path(outbox_path).write_text(
                json.dumps({"messages": messages, **self.options})
            )
            return WriterCommitMessage()

    class Echo(DataSource):
        def schema(self):
            return "key string, value string"

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Echo)
    kafka_topic = open_topic(spark, TopicSettings(**REMOTE_SETTINGS))
    monkeypatch.setattr(type(kafka_topic), "connector", Echo.name())
    return kafka_topic


def test_batch_read_authenticates_over_tls_and_starts_at_earliest_offset(kafka):
    options = dict(kafka.read().collect())
    assert options["kafka.bootstrap.servers"] == REMOTE_SETTINGS["bootstrap_servers"]
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.mechanism"] == "PLAIN"
    assert options["kafka.sasl.jaas.config"].endswith(
        f'username="tester" password="{SECRET}";'
    )
    assert (options["subscribe"], options["startingoffsets"]) == (
        "invoices",
        "earliest",
    )


def test_stream_read_authenticates_and_starts_at_earliest_offset(
    spark, kafka, workspace
):
    rate_limited_topic = open_topic(
        spark, TopicSettings(**REMOTE_SETTINGS, max_batch_messages=7)
    )
    job = StreamJob(
        "echo",
        rate_limited_topic,
        lambda df: df,
        workspace.batch_log("options", KEY_VALUE_SCHEMA),
    )
    with StreamGroup([job]) as streams:
        streams.wait_until_caught_up()
    options = dict(job.table.read().collect())
    assert options == dict(kafka.read().collect()) | {"maxoffsetspertrigger": "7"}


def test_publishing_waits_for_all_replicas(kafka, frame, tmp_path):
    assert kafka.publish(frame([("k", "é")], KEY_VALUE_SCHEMA).coalesce(1)) == 1
    sent = json.loads((tmp_path / "outbox.json").read_text())
    assert (sent["topic"], sent["kafka.acks"]) == ("invoices", "all")
    assert sent["messages"] == [["k", "é"]]


def test_password_is_never_exposed(kafka, capsys):
    kafka.read().explain(extended=True)
    assert SECRET not in capsys.readouterr().out + repr(kafka) + kafka.transport
    with pytest.raises(SettingsError) as exc_info:
        parse_section(TopicSettings, {**REMOTE_SETTINGS, "pasword": SECRET})
    assert "pasword is unknown" in str(exc_info.value) and SECRET not in str(
        exc_info.value
    )


def test_password_is_escaped_in_jaas_config(spark):
    kafka_topic = open_topic(
        spark, TopicSettings(**REMOTE_SETTINGS | {"password": 'a"; b\\'})
    )
    assert kafka_topic.read_options()["kafka.sasl.jaas.config"].endswith(
        'password="a\\"; b\\\\";'
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        REMOTE_SETTINGS | {"folder": "log"},
        REMOTE_SETTINGS | {"password": ""},
        REMOTE_SETTINGS | {"sasl_mechanism": "X"},
    ],
    ids=["nowhere", "two_places", "no_password", "unknown_mechanism"],
)
def test_rejects_invalid_topic_settings(settings):
    with pytest.raises(SettingsError):
        TopicSettings(**settings)


def test_environment_overrides_settings_file(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[topic]\nname = "bills"\nbootstrap_servers = "old.invalid:9092"\n'
    )
    environment = {
        f"WEIRHOUSE_TOPIC_{name.upper()}": value
        for name, value in REMOTE_SETTINGS.items()
    }
    settings = load_settings(str(settings_path), environment | {"UNRELATED": "1"})
    assert settings == {"topic": {"name": "bills", **REMOTE_SETTINGS}}


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, topic, frame):
    other_topic = open_topic(
        spark, TopicSettings(name="other", folder=topic.settings.folder)
    )
    other_topic.publish(frame([("x", "0")], KEY_VALUE_SCHEMA))
    assert topic.publish(frame([("a", "1"), (None, None)], KEY_VALUE_SCHEMA)) == 2
    assert topic.publish(frame([("a", "1")], KEY_VALUE_SCHEMA)) == 1

    assert_rows_equal(
        topic.read().select("key", "value"), [(b"a", b"1"), (b"a", b"1"), (None, None)]
    )
    assert topic.read().select("partition", "offset").distinct().count() == 3
    assert len(preview_messages(topic.read(), n_rows=2).splitlines()) == 2


def test_publishing_fills_missing_fields_and_rejects_invalid_files(
    workspace, topic, frame
):
    # Two of the files are intentionally invalid.
    files = {
        "good.json": '[{"invoice_id": "i1", "customer_id": "a", "due_date,": "2025-05-01"}]',
        "mistyped.json": '[{"amount": 1}, {"amount": "2"}]',
        "cut_off.json": '[{"amount": 1},',
    }
    files_df = frame(files.items(), FILES_SCHEMA)
    assert publish_files(workspace, files_df, topic) == PublishResult(
        n_messages=1, n_rejected_files=2
    )
    expected_rejections = [
        ("mistyped.json", "wrong_type"),
        ("cut_off.json", "not_an_array"),
    ]
    assert_rows_equal(rejected_files_table(workspace).read(), expected_rejections)
    value = b'{"invoice_id":"i1","customer_id":"a","amount":0.0,"invoice_date":"","due_date":""}'
    assert_rows_equal(topic.read().select("key", "value"), [(b"a", value)])


@pytest.mark.parametrize(
    "exact, keys", [(False, [b"", b"a", b"b", b"c"]), (True, [b"", b"a"])]
)
def test_field_names_are_case_insensitive_unless_exact(
    workspace, topic, frame, exact, keys
):
    files = {
        "twins.json": '[{"customer_id": "a", "CUSTOMER_ID": "b", "Customer_Id": null}]',
        "null.json": '[{"Customer_ID": "c"}, null, {"customer_id": "a", "customer_\\u0130d": 1}]',
        "mistyped_twin.json": '[{"AMOUNT": "1", "amount": 1}]',
        "no_object.json": '[{"customer_id": "d"}, ""]',
    }
    publish_files(workspace, frame(files.items(), FILES_SCHEMA), topic, exact)
    assert_rows_equal(topic.read().select("key"), list(zip(keys)))


def test_publishing_reads_each_file_once(spark, workspace, topic):
    n_reads = spark.sparkContext.accumulator(0)

    @udf("string", useArrow=False)
    def read_content(file_id):
        n_reads.add(1)
        return "[{}]" if file_id else "{"

    files_df = spark.range(2).select(col("id").cast("string"), read_content("id"))
    assert publish_files(
        workspace, files_df.toDF("file_name", "content"), topic
    ) == PublishResult(1, 1)
    assert n_reads.value == 2


def test_non_string_ids_parse_identically_in_files_and_messages(frame):
    ids = ["100.0", "12.50", "1e3", "true", '{"b":1,"a":2}', "[1, 2.0]", str(10**30)]
    invoices = [f'{{"invoice_id": {raw_id}}}' for raw_id in ids]
    files_df = frame([("a.json", f"[{', '.join(invoices)}]")], FILES_SCHEMA)
    reconciled_df = reconcile_delivery(
        files_df, frame([(None, invoice) for invoice in invoices], KEY_VALUE_SCHEMA)
    )
    assert_rows_equal(reconciled_df.groupBy("status").count(), [("equal", len(ids))])
    assert {"100.0", '{"b":1,"a":2}'} <= {
        row.invoice_id for row in reconciled_df.collect()
    }


def test_each_received_message_confirms_at_most_one_sent_message(frame):
    sent_rows = [
        ("files", "k", "v"),
        ("topic", "k", "v"),
        ("topic", None, "x"),
        ("topic", "a", "b"),
    ]
    received_df = frame(
        [("k", "v"), ("x", None), ("a", "b"), ("a", "b")], KEY_VALUE_SCHEMA
    )
    confirmed_df = confirm_delivery(
        frame(sent_rows, f"origin string, {KEY_VALUE_SCHEMA}"), received_df
    )
    assert_rows_equal(
        confirmed_df.drop("bytes_sent"), [("files", 1, 1), ("topic", 3, 1)]
    )


def test_transfer_reports_only_sent_messages_when_source_grows(spark, topic, tmp_path):
    @udf("array<string>", useArrow=False)
    def append_and_list_messages():
        (tmp_path / f"{len(list(tmp_path.glob('*.message')))}.message").touch()
        return [file.name for file in tmp_path.glob("*.message")]

    source_df = spark.range(1).select(
        lit("k"), explode(append_and_list_messages.asNondeterministic()())
    )
    report_df = transfer_messages({"live": source_df.toDF("key", "value")}, topic)
    assert_rows_equal(report_df.select("n_sent", "n_confirmed"), [(1, 1)])
