"""Tests for the arguments passed to the object store, Kafka and Iceberg connectors. No external service is contacted."""

from datetime import date, datetime
from unittest.mock import MagicMock

from pyspark.sql import SparkSession

from quayside.operators.merge import MergeRule
from quayside.sources.iceberg_table import IcebergTable
from quayside.sources.storage import Folder, s3_options
from quayside.sources.table import by_day
from quayside.sources.topic import KafkaTopic
from tests.builders import make_df

# Dummy endpoint and credentials for testing.
STORE = {
    "fs.s3a.endpoint": "http://store.example:9000",
    "fs.s3a.endpoint.region": "north-1",
    "fs.s3a.path.style.access": "true",
    "fs.s3a.access.key": "made-up",
    "fs.s3a.secret.key": "also-made-up",
}


def make_builder_mock(*chained_methods: str) -> MagicMock:
    """Create a mock builder whose ``chained_methods`` return the builder itself."""
    builder = MagicMock()
    for name in chained_methods:
        getattr(builder, name).return_value = builder
    return builder


def test_serialized_filesystem_uses_session_s3a_config(spark, configure):
    configure(STORE)
    folder = Folder.at(spark, "s3a://raw/taxi/") / "upload_id=u"
    assert (folder.uri, folder.path) == (
        "s3a://raw/taxi/upload_id=u",
        "raw/taxi/upload_id=u",
    )
    (serialized_options,) = folder.filesystem.__reduce__()[1]
    expected = {
        "endpoint_override": "store.example:9000",
        "scheme": "http",
        "region": "north-1",
    }
    expected |= {
        "access_key": "made-up",
        "secret_key": "also-made-up",
        "force_virtual_addressing": False,
    }
    assert expected.items() <= serialized_options.items()


def test_per_bucket_config_overrides_global_config(spark, configure):
    configure(
        STORE
        | {
            "fs.s3a.bucket.far.endpoint": "far.example",
            "fs.s3a.bucket.far.path.style.access": "false",
        }
    )
    expected = {
        "endpoint_override": "far.example",
        "scheme": "https",
        "force_virtual_addressing": True,
    }
    assert expected.items() <= s3_options(spark, "far").items()
    configure({"fs.s3a.connection.ssl.enabled": "false"})
    assert s3_options(spark, "far")["scheme"] == "http"


def test_kafka_reads_from_earliest_offset_and_writes_keyed_messages(spark, monkeypatch):
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        "chunks",
        100,
        {"kafka.security.protocol": "SASL_SSL"},
    )
    connection_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_SSL",
    }
    messages_df = make_df(spark, "msg_key string, msg_value string, n int", [])
    written_columns = []
    connector = make_builder_mock("format", "options")
    monkeypatch.setattr(SparkSession, "readStream", connector)
    monkeypatch.setattr(
        type(messages_df),
        "write",
        property(lambda df: written_columns.append(df.columns) or connector),
    )

    topic.stream()
    subscription_options = {
        "subscribe": "chunks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 100,
    }
    connector.options.assert_called_with(**connection_options, **subscription_options)
    topic.publish(messages_df, "n")
    connector.options.assert_called_with(**connection_options, topic="chunks")
    assert [call.args for call in connector.format.mock_calls] == [("kafka",)] * 2
    assert written_columns == [["key", "value"]] and connector.save.called


def test_iceberg_upsert_partitions_by_day_and_merges_only_affected_partitions(
    spark, monkeypatch
):
    df = make_df(spark, "at timestamp_ntz, value int", [(datetime(2025, 10, 6), 1)])
    table = IcebergTable(spark, "readings", by_day("day", "at"))
    writer = make_builder_mock("tableProperty", "using", "partitionedBy")
    monkeypatch.setattr(type(df), "writeTo", lambda *_: writer)
    table.upsert(df, MergeRule(["at"]))
    properties = dict(call.args for call in writer.tableProperty.mock_calls)
    assert properties == {
        "format-version": "2",
        "write.parquet.compression-codec": "snappy",
    }
    assert writer.using.call_args.args == ("iceberg",) and writer.create.called
    assert "days(at)" in str(writer.partitionedBy.call_args)

    merge_into = MagicMock()
    monkeypatch.setattr(type(df), "mergeInto", merge_into)
    monkeypatch.setattr(table, "exists", lambda: True)
    table.upsert(df, MergeRule(["at"]), [date(2025, 10, 6)])
    condition = str(merge_into.call_args.args[1])
    assert "<=>" in condition and "2025-10-06" in condition
    clauses = "().whenMatched().delete().whenMatched().updateAll().whenNotMatched().insertAll().merge"
    assert merge_into.mock_calls[-1][0] == clauses
