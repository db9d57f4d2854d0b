"""Check that streaming jobs reach the same final state regardless of batching, replays or interruptions."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import day

from quayside import trips
from quayside.operators.csv_files import infer_types
from quayside.operators.events import get_valid_events
from quayside.plans.landing import LandingOptions, land_chunks, list_landed_objects
from quayside.sources.chunk_store import BLOCK_BYTES, ChunkStore
from quayside.sources.feed import Feed
from quayside.sources.raw_zone import RawZone
from quayside.sources.topic import FolderTopic
from quayside.streaming import landing
from quayside.streaming.bronze import RawFileLoadJob, TripUpsertJob
from quayside.streaming.events import EventRouter, EventValidator, ManifestKeeper
from quayside.streaming.job import StreamJob
from quayside.streaming.monitors import (
    HeaderChanges,
    HourlyThroughput,
    OverdueChunkMonitor,
    UploadProgress,
)
from quayside.streaming.totals import ZoneTotals
from tests.builders import (
    TRIP_HEADER,
    list_data_files,
    make_event,
    landed,
    make_message,
    make_messages_df,
    make_parquet_bytes,
    write_file,
    make_raw_trip,
    make_trip_csv_line,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, str(tmp_path / "landed"), trips.LANDED_SCHEMA)


@pytest.fixture
def route(spark, tmp_path, topic) -> landing.ChunkRoute:
    return landing.ChunkRoute(
        topic,
        ChunkStore(spark, str(tmp_path / "chunks")),
        RawZone(spark, str(tmp_path / "raw")),
    )


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def stop(*_) -> None:
    raise RuntimeError("made-up stop")


def run_with_batch_replay(job: StreamJob) -> None:
    """Fail after a batch is written but before Spark commits it, then restart so the batch is processed twice."""
    original_process = job.process
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(job, "process", lambda *args: stop(original_process(*args)))
        job.run()
    job.run()


def test_router_respects_batch_size_and_deduplicates_redeliveries(
    spark, tmp_path, warehouse, checkpoint
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1)
    for offsets in ([0, 1], [1, 2], [3]):
        topic.append(
            make_messages_df(
                spark, *[make_message(offset, make_event()) for offset in offsets]
            )
        )
    job = EventRouter(topic, warehouse, checkpoint)
    run_with_batch_replay(job)
    assert_rows_equal(
        job.routes.rows().select("topic_offset", "batch_id"),
        [(0, 0), (1, 0), (2, 1), (3, 2)],
    )


def test_rejected_messages_keep_their_raw_value(spark, topic, warehouse, checkpoint):
    topic.append(
        make_messages_df(spark, make_message(0, "ping"), make_message(1, make_event()))
    )
    job = EventValidator(topic, warehouse, checkpoint)
    run_with_batch_replay(job)
    assert_rows_equal(
        job.rejected.rows().select("msg_value", "reason"), [("ping", "not_json_object")]
    )
    assert_rows_equal(
        job.valid.rows().select("headers", "published_at"),
        [(["a", "b"], datetime(2025, 10, 10, 0, 0, 0, 1))],
    )


def test_manifest_keeps_latest_event_by_send_time(spark, topic, warehouse, checkpoint):
    job = ManifestKeeper(topic, warehouse, checkpoint)
    correction = make_message(0, make_event(row_count=11), sent_hour=5)
    topic.append(make_messages_df(spark, correction))
    job.run()
    topic.append(
        make_messages_df(
            spark, correction, make_message(1, make_event(row_count=10), sent_hour=1)
        )
    )
    run_with_batch_replay(job)
    assert_rows_equal(
        job.manifest.rows().select("row_count", "message_count"), [(11, 2)]
    )


def test_progress_advances_when_sequence_gap_is_filled(
    spark, topic, warehouse, checkpoint
):
    job = UploadProgress(topic, warehouse, checkpoint)
    topic.append(
        make_messages_df(
            spark,
            *[
                make_message(chunk_id, make_event("u", chunk_id))
                for chunk_id in (1, 3, 4)
            ],
        )
    )
    job.run()
    assert_rows_equal(job.progress.rows(), [("u", 3, 30, 1)])
    topic.append(
        make_messages_df(
            spark,
            make_message(5, make_event("u", 2)),
            make_message(6, make_event("u", 2**63 - 1)),
        )
    )
    run_with_batch_replay(job)
    assert_rows_equal(job.progress.rows(), [("u", 5, 50, 4)])


def test_late_first_event_reassigns_chunk_throughput_to_another_day(
    spark, topic, warehouse, checkpoint
):
    job = HourlyThroughput(topic, warehouse, checkpoint)
    topic.append(make_messages_df(spark, make_message(0, make_event(), sent_hour=5)))
    job.run()
    topic.append(
        make_messages_df(
            spark,
            make_message(
                1, make_event(published_at="2024-01-01T07:59:59"), sent_hour=1
            ),
        )
    )
    run_with_batch_replay(job)
    assert_rows_equal(
        job.throughput.rows(), [("taxi", datetime(2024, 1, 1, 7), 1, 1, 10, 0.5)]
    )


def test_late_event_renumbers_header_versions(spark, topic, warehouse, checkpoint):
    job = HeaderChanges(topic, warehouse, checkpoint)
    topic.append(
        make_messages_df(
            spark, make_message(0, make_event("u")), make_message(1, make_event("v"))
        )
    )
    job.run()
    topic.append(
        make_messages_df(
            spark,
            make_message(2, make_event("u")),
            make_message(
                3, make_event(headers=["a"], published_at="2020-01-01T00:00:00")
            ),
        )
    )
    run_with_batch_replay(job)
    assert_rows_equal(
        job.layouts.rows().drop("dataset_name", "first_seen_at"),
        [(1, "a", 1, None, None), (2, "a,b", 2, 1, 0)],
    )


def test_overdue_alert_clears_when_on_time_landing_is_reported(
    spark, topic, feed, warehouse, checkpoint
):
    job = OverdueChunkMonitor(topic, feed, warehouse, checkpoint)
    topic.append(
        make_messages_df(
            spark,
            make_message(0, make_event("timely")),
            make_message(1, make_event("late")),
        )
    )
    feed.append(landed(spark, [make_raw_trip()], "announced afterwards"))
    job.run()
    assert job.alerts(as_of=datetime(2025, 10, 10, 1)).isEmpty()
    assert job.alerts(as_of=datetime(2025, 10, 10, 3)).count() == 2
    topic.append(
        make_messages_df(spark, make_message(2, make_event("announced afterwards")))
    )
    feed.append(
        landed(spark, [make_raw_trip()], "timely", hour=2).union(
            landed(spark, [make_raw_trip()], "late", hour=3)
        )
    )
    run_with_batch_replay(job)
    assert_rows_equal(
        job.alerts().select("upload_id", "landed_at"),
        [("late", datetime(2025, 10, 10, 3))],
    )


def test_zone_totals_use_corrected_amount_regardless_of_arrival_order(
    spark, feed, warehouse, checkpoint
):
    job = ZoneTotals(feed, warehouse, checkpoint)
    feed.append(
        landed(
            spark,
            [
                make_raw_trip(total_amount="-20"),
                make_raw_trip(minute=1, total_amount="5"),
            ],
            hour=5,
        )
    )
    job.run()
    feed.append(
        landed(
            spark,
            [
                make_raw_trip(total_amount="20"),
                make_raw_trip(tpep_pickup_datetime="junk"),
            ],
            hour=1,
        )
    )
    run_with_batch_replay(job)
    assert_rows_equal(
        job.totals.rows().select("trip_count", "total_sum", "superseded_rows"),
        [(2, -15.0, 1), (1, 1.0, 0)],
    )


def test_late_trip_is_upserted_without_rewriting_other_partitions(
    spark, feed, warehouse, checkpoint
):
    table = warehouse.trip_table()
    job = TripUpsertJob(feed, table, checkpoint)
    feed.append(landed(spark, [make_raw_trip(day=1), make_raw_trip(day=30)]))
    job.run()
    recent_files = list_data_files(table.location)["pickup_day=2025-10-30"]
    feed.append(
        landed(
            spark,
            [make_raw_trip(day=1, fare_amount="2"), make_raw_trip(day=1, vendorid="x")],
            hour=1,
        )
    )
    run_with_batch_replay(job)
    assert_rows_equal(
        table.read().select(day("pickup_day"), "vendor_id", "fare_amount"),
        [(1, 1, 2.0), (1, None, 1.0), (30, 1, 1.0)],
    )
    assert list_data_files(table.location)["pickup_day=2025-10-30"] == recent_files


def test_only_new_or_replaced_raw_files_are_loaded(
    spark, tmp_path, route, warehouse, checkpoint
):
    def write_raw_file(name: str, content: bytes, mtime: int) -> None:
        os.utime(
            write_file(tmp_path, f"raw/taxi/upload_id=u/{name}.parquet", content),
            (mtime, mtime),
        )

    table = warehouse.trip_table()
    job = RawFileLoadJob(route.zone, warehouse, table, checkpoint)
    write_raw_file("empty", b"", mtime=1)
    write_raw_file("withdrawn", make_parquet_bytes([make_raw_trip(9)]), mtime=1)
    job.note_arrivals()
    (tmp_path / "raw/taxi/upload_id=u/withdrawn.parquet").unlink()
    job.run()
    write_raw_file(
        "a",
        make_parquet_bytes(
            [make_raw_trip(1, fare_amount="1"), make_raw_trip(2, fare_amount="2")]
        ),
        mtime=10**9,
    )
    job.run()
    write_raw_file(
        "a", make_parquet_bytes([make_raw_trip(2, fare_amount="3")]), mtime=10**9 + 1
    )
    write_raw_file(
        "years older",
        make_parquet_bytes(
            [make_raw_trip(1, fare_amount="4"), make_raw_trip(3, fare_amount="5")]
        ),
        mtime=2,
    )
    run_with_batch_replay(job)
    files = list_data_files(table.location)
    job.run()
    assert list_data_files(table.location) == files
    assert_rows_equal(table.rows().select("fare_amount"), [(1.0,), (3.0,), (5.0,)])
    skipped_keys = [
        (f"taxi/upload_id=u/{name}.parquet",) for name in ("empty", "withdrawn")
    ]
    assert_rows_equal(job.skipped.rows().select("object_key"), skipped_keys)


@pytest.mark.parametrize("runs", [1, 3])
def test_mixed_schema_raw_files_load_consistently_regardless_of_batching(
    tmp_path, route, warehouse, checkpoint, runs
):
    incomplete_trip = {
        name: value for name, value in make_raw_trip(3).items() if name != "extra"
    }
    job = RawFileLoadJob(route.zone, warehouse, warehouse.trip_table(), checkpoint)
    for index, trip in enumerate(
        [make_raw_trip(1), make_raw_trip(2, airport_fee="1"), incomplete_trip]
    ):
        write_file(
            tmp_path,
            f"raw/taxi/upload_id=u/{index}.parquet",
            make_parquet_bytes([trip]),
        )
        if index >= 3 - runs:
            job.run()
    assert_rows_equal(job.table.read().select(day("pickup_day")), [(1,), (2,)])
    assert_rows_equal(
        job.skipped.rows().select("error_text"), [("the file lacks the columns extra",)]
    )


def test_consumers_keep_no_state_per_message(spark, tmp_path, topic, warehouse):
    topic.append(
        make_messages_df(
            spark, make_message(0, make_event()), make_message(2**40, make_event())
        )
    )
    for job_type in (EventRouter, EventValidator, ManifestKeeper):
        job_type(topic, warehouse, str(tmp_path / job_type.__name__)).run()
    assert not list(tmp_path.glob("*/state"))
    assert len(list_data_files(tmp_path / "tables/chunk_routes")) == 2


def test_landing_preserves_names_and_reports_incomplete_chunks(
    spark, tmp_path, route, warehouse, checkpoint, caplog
):
    uploads = {
        "long" * 55: b"n\n1\n",
        "100%": b'n\n"1\n2\n',
        "latin": b"n\n\xe9\n",
        "u" * 250: b"n\n1\n",
    }
    for offset, (upload_id, content) in enumerate(uploads.items()):
        write_file(tmp_path, f"chunks/{upload_id}/taxi_1_0.csv", content)
        route.topic.append(
            make_messages_df(
                spark,
                make_message(
                    offset, make_event(upload_id, row_count=content.count(b"\n") - 1)
                ),
            )
        )
    job = landing.ChunkLanding(route, warehouse, checkpoint)
    job.run()
    expected_keys = [
        (f"taxi/upload_id={upload_id}/chunk_1.parquet",)
        for upload_id in list(uploads)[:3]
    ]
    assert_rows_equal(
        list_landed_objects(route.zone).select("object_key"), expected_keys
    )
    incomplete_df = job.landings.rows().filter(landing.INCOMPLETE_CHUNK_CONDITION)
    incomplete_df = incomplete_df.select(
        "outcome", "row_count", "announced_rows", "undecodable"
    )
    assert_rows_equal(
        incomplete_df,
        [("landed", 1, 2, 0), ("landed", 1, 1, 1), ("name_too_long", 1, 1, 0)],
    )
    assert "100%/taxi_1_0.csv is landed with 1 records of 2" in caplog.text


def test_landing_infers_chunk_schema_and_keeps_latest_version_by_send_time(
    spark, tmp_path, route, warehouse, checkpoint
):
    write_file(
        tmp_path,
        "chunks/u/new.csv",
        'n,x,at,note\r\n+1,1e2,2025-03-09 02:30:00,"a\r\n""b"""\r\n\r\n,3\r\n',
    )
    write_file(tmp_path, "chunks/u/old.csv", "n\nolder\n")
    write_file(tmp_path, "chunks/u/blank.csv", "n\n")
    job = landing.ChunkLanding(route, warehouse, checkpoint)
    route.topic.append(
        make_messages_df(
            spark, make_message(0, make_event(filename="new.csv"), sent_hour=2)
        )
    )
    job.run()
    later_events = [
        ("old.csv", 1),
        ("blank.csv", 3),
        ("gone.csv", 3),
        ("../u/new.csv", 3),
        ("x" * 300, 3),
    ]
    route.topic.append(
        make_messages_df(
            spark,
            *[
                make_message(offset, make_event(filename=name), hour)
                for offset, (name, hour) in enumerate(later_events, 1)
            ],
        )
    )
    route.topic.append(make_messages_df(spark, make_message(9, "{")))
    run_with_batch_replay(job)

    assert pq.ParquetFile(
        tmp_path / "raw/taxi/upload_id=u/chunk_1.parquet"
    ).read().to_pylist() == [
        {"n": 1, "x": 100.0, "at": datetime(2025, 3, 9, 2, 30), "note": 'a\r\n"b"'},
        {"n": None, "x": 3.0, "at": None, "note": None},
    ]
    assert_rows_equal(
        list_landed_objects(route.zone).select("column_types"),
        [("n:int,x:double,at:timestamp,note:string",)],
    )
    assert_rows_equal(
        job.landings.rows().groupBy("outcome").count(),
        [("landed", 1), ("superseded", 1), ("empty", 1), ("absent", 3)],
    )
    assert job.rejected.rows().count() == 1


def test_landed_column_types_match_inference_report(spark, tmp_path, route):
    values_by_type = {
        "int": ["+7", "-0", "-2147483648", "0" * 30 + "1"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "+.5", "5.", "1E-2", "1e999", "1e-999"],
        "timestamp": ["0001-01-01 00:00:00", "9999-12-31 23:59:59"],
        "string": [
            "",
            " 1",
            "NaN",
            "0x10",
            "２",
            "2025-01-01 24:00:00",
            "2025-01-01 23:59:60",
            "0000-01-01 00:00:00",
        ],
    }
    expected = [
        (value, type_name)
        for type_name, values in values_by_type.items()
        for value in values
    ]
    header = ",".join(f"[{value}]" for value, _ in expected)
    write_file(
        tmp_path,
        "chunks/u/taxi_1_0.csv",
        header + "\n" + ",".join(value for value, _ in expected),
    )
    inferred_df = infer_types(route.store.fetch(route.store.files()))
    assert_rows_equal(
        inferred_df.select("column_name", "inferred_type"),
        [(f"[{value}]", type_name) for value, type_name in expected],
    )
    events_df = get_valid_events(make_messages_df(spark, make_message(0, make_event())))
    land_chunks(events_df, route.store, route.zone, LandingOptions()).collect()
    assert list_landed_objects(route.zone).first().column_types == ",".join(
        f"[{value}]:{type_name}" for value, type_name in expected
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_landing_preserves_all_records_in_multi_block_chunk(
    spark, tmp_path, route, multiline
):
    notes = [
        f"é{n}" + ("\n" if multiline else ",") * 50 for n in range(BLOCK_BYTES // 20)
    ]
    write_file(
        tmp_path,
        "chunks/u/taxi_1_0.csv",
        "note\n" + "".join(f'"{note}"' + "\r\n" * 30 for note in notes),
    )
    events_df = get_valid_events(make_messages_df(spark, make_message(0, make_event())))
    land_chunks(events_df, route.store, route.zone, LandingOptions(multiline)).collect()
    assert (
        pq.ParquetFile(tmp_path / "raw/taxi/upload_id=u/chunk_1.parquet")
        .read()["note"]
        .to_pylist()
        == notes
    )


def test_failure_between_landing_and_loading_loses_no_data(
    spark, tmp_path, route, warehouse, checkpoint, monkeypatch
):
    def write_chunk(name: str, mtime: int, *lines: str) -> None:
        os.utime(
            write_file(tmp_path, f"chunks/u/{name}", "\n".join([TRIP_HEADER, *lines])),
            (mtime, mtime),
        )

    write_chunk(
        "new.csv",
        2,
        make_trip_csv_line(fare_amount="2"),
        make_trip_csv_line(day=2, vendorid="1e2"),
    )
    write_chunk(
        "old.csv", 1, make_trip_csv_line(fare_amount="9"), make_trip_csv_line(day=3)
    )
    table = warehouse.trip_table()
    job = landing.ChunkLoadJob(route, warehouse, table, checkpoint)
    route.topic.append(
        make_messages_df(spark, make_message(0, make_event(filename="new.csv")))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(landing, "upsert_trips", stop)
        job.run()
    route.topic.append(
        make_messages_df(
            spark, make_message(1, make_event(filename="old.csv"), sent_hour=9)
        )
    )
    job.run()
    assert_rows_equal(
        table.read().select(day("pickup_day"), "vendor_id", "fare_amount"),
        [(1, 1, 2.0), (2, None, 1.0), (3, 1, 1.0)],
    )
