import json
from datetime import datetime

from pyspark.sql.functions import lit, timestamp_seconds

from quayside.operators.events import EVENT_FIELDS, decode_events
from quayside.queries import uploads, uploads_sql
from quayside.sources.topic import MESSAGE_SCHEMA, FolderTopic, parse_kafka_records
from tests.builders import make_event, make_df, make_message, make_messages_df, table
from tests.compare import assert_tables_equal, run_sql

VALID_EVENT_JSON = json.dumps(make_event())


def get_validation_results(spark, payloads: list) -> list[tuple]:
    decoded_df = decode_events(
        make_messages_df(
            spark,
            *[make_message(offset, payload) for offset, payload in enumerate(payloads)],
        )
    )
    return [
        tuple(row)
        for row in decoded_df.orderBy("topic_offset")
        .select("reason", "bad_field")
        .collect()
    ]


def test_validation_ignores_field_order_whitespace_and_extra_fields(spark):
    event_without_path = {
        name: value for name, value in make_event().items() if name != "file_path"
    }
    payloads = [
        f" \n{json.dumps(dict(reversed(make_event().items())), indent=2)}\t",
        event_without_path,
        make_event(
            trace={"chunk_id": "x"},
            corrupt="x",
            items=1,
            headers=[],
            chunk_size_mb=3,
            row_count=-(2**63),
        ),
        make_event(
            chunk_size_mb=1e-30, published_at="2025-10-10T00:00:00", upload_id=""
        ),
        VALID_EVENT_JSON.replace("{", '{"chunk_id": "replaced by the later one", ', 1),
    ]
    assert get_validation_results(spark, payloads) == [(None, None)] * len(payloads)


def test_validation_requires_single_well_formed_json_object(spark):
    # Deliberately malformed messages.
    payloads = [
        None,
        "",
        "null",
        "42",
        '"x"',
        f"[{VALID_EVENT_JSON}]",
        VALID_EVENT_JSON[:-1],
        VALID_EVENT_JSON[:-1] + ",}",
        VALID_EVENT_JSON.replace('"', "'"),
    ]
    suffixes = [
        " x",
        "}",
        "]",
        "]}",
        VALID_EVENT_JSON,
        f",{VALID_EVENT_JSON}",
        '],"x":[',
        ',{"chunk_id":1}]}',
        '],"items":[{},' + VALID_EVENT_JSON,
    ]
    payloads += [VALID_EVENT_JSON + suffix for suffix in suffixes]
    payloads += [
        VALID_EVENT_JSON.replace("0.5", literal) for literal in ("NaN", "00.5", "tru")
    ]
    assert get_validation_results(spark, payloads) == [("not_json_object", None)] * len(
        payloads
    )


def test_missing_field_takes_precedence_over_wrong_type(spark):
    payloads = [
        "{}",
        make_event(chunk_id="3", api_endpoint=None),
        VALID_EVENT_JSON.replace("row_count", "Row_Count"),
    ]
    assert get_validation_results(spark, payloads) == [
        ("missing_field", name) for name in ("upload_id", "api_endpoint", "row_count")
    ]


def test_validation_does_not_coerce_types(spark):
    invalid_fields = [
        ("upload_id", 5),
        *[("chunk_id", value) for value in ("3", 3.0, 1e20, 2**63, True)],
        ("chunk_size_mb", "0.5"),
        ("file_path", {}),
        *[
            ("headers", value)
            for value in ("a,b", ["a", 1], ["a", None], [None], [["a"]])
        ],
        *[
            ("published_at", value)
            for value in (
                "2025-02-30T00:00:00",
                "2025-10-10 00:00:00",
                "2025-10-10T00:00:00Z",
            )
        ],
    ]
    actual = get_validation_results(
        spark, [make_event() | {name: value} for name, value in invalid_fields]
    )
    assert actual == [("wrong_type", name) for name, _ in invalid_fields]


def test_published_events_match_source_chunks(spark, snapshot_dir):
    sql = f"SELECT c.*, received_at FROM ({uploads_sql.CSV_UPLOAD_TO_CHUNKS}) c JOIN upload_requests USING (upload_id)"
    chunks = {
        (chunk["upload_id"], chunk["chunk_id"]): chunk
        for chunk in run_sql(sql, snapshot_dir).to_pylist()
    }
    for row in uploads.chunk_events_publish(spark, snapshot_dir).collect():
        chunk, payload = chunks.pop((row.msg_key, row.chunk_id)), json.loads(
            row.msg_value
        )
        chunk_path = f"{chunk['upload_id']}/{chunk['filename']}"
        derived_fields = {
            "file_path": f"/tmp/csv-chunks/{chunk_path}",
            "api_endpoint": f"http://uploads.example:8000/api/v1/chunks/{chunk_path}/download",
            "published_at": chunk.pop("received_at").isoformat(timespec="microseconds"),
        }
        assert list(payload) == list(EVENT_FIELDS) and payload == chunk | derived_fields
        assert all(
            row[name] == payload[name] for name in [*derived_fields, "row_count"]
        )
    assert not chunks


def test_folder_topic_partitions_by_key_and_preserves_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    topic = FolderTopic(spark, str(tmp_path))
    for start in (0, 300):
        batch_df = spark.range(start, start + 300).selectExpr(
            "id", "string(id % 4) AS msg_key", "string(id) AS msg_value"
        )
        topic.publish(batch_df.repartition(5), order_by="id")
    messages = topic.read().orderBy("topic_offset").collect()
    assert len({row.topic_offset for row in messages}) == 600
    for key in range(4):
        key_messages = [row for row in messages if row.msg_key == str(key)]
        assert [int(row.msg_value) for row in key_messages] == list(range(key, 600, 4))
        assert len({row.topic_partition for row in key_messages}) == 1


def test_parses_kafka_records_with_utc_timestamps(spark):
    records_df = make_df(
        spark,
        "partition int, offset bigint, key binary, value binary",
        [(2, 7, b"k", b"{}")],
    )
    actual_df = parse_kafka_records(
        records_df.withColumn("timestamp", timestamp_seconds(lit(3600)))
    )
    assert_tables_equal(
        actual_df, table(MESSAGE_SCHEMA, [(2, 7, datetime(1970, 1, 1, 1), "k", "{}")])
    )
