import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from quayside.errors import InputError
from quayside.operators.events import get_valid_events
from quayside.plans.upload import (
    UploadLimits,
    validate_requests,
    publish_stored_chunk_events,
    describe_stored_chunks,
    upload_chunks,
)
from quayside.queries import uploads, uploads_sql
from quayside.reports import chunks
from quayside.reports.uploads import (
    compute_content_ids,
    find_malformed_lines,
    check_reassembly,
)
from quayside.scratch import Scratch
from quayside.sources.chunk_store import ChunkStore
from quayside.sources.topic import FolderTopic
from quayside.sources.uploads import REQUEST_SCHEMA, ChunkSettings, read_uploads
from tests.builders import make_df, write_file, request, upload_lines
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql

BASE_URL = "http://uploads.example"


def read_stored_chunks(folder) -> list[bytes]:
    return [
        path.read_bytes()
        for path in sorted(
            folder.glob("*/*"), key=lambda path: int(path.name.split("_")[-2])
        )
    ]


def make_sinks(spark, folder) -> tuple[ChunkStore, FolderTopic]:
    return ChunkStore(spark, str(folder / "chunks")), FolderTopic(
        spark, str(folder / "topic")
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    rows=st.lists(st.text(alphabet='a," \ré', max_size=5), min_size=10, max_size=30),
    limit=st.integers(1, 7),
)
def test_chunking_preserves_upload_content(spark, tmp_path_factory, rows, limit):
    folder = tmp_path_factory.mktemp("upload")
    requests_df = make_df(
        spark, REQUEST_SCHEMA, [request("u", chunk_type="rows", chunk_rows=limit)]
    )
    upload_chunks(
        requests_df,
        upload_lines(spark, step=3000, u=[" a,b\r", *rows]),
        *make_sinks(spark, folder),
        BASE_URL,
    )
    expected = [
        "".join(f"{line}\n" for line in ["a,b", *rows[start : start + limit]])
        for start in range(0, len(rows), limit)
    ]
    assert read_stored_chunks(folder / "chunks") == [text.encode() for text in expected]


def test_multi_split_file_is_chunked_in_order_with_matching_events(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 100_000,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 777,
        }
    )
    body = (
        "".join(f"{n},{'é' * (n % 40)}\r\n" for n in range(60_000))
        + "last,line without a line feed"
    )
    write_file(tmp_path, "in/a b+c.csv", "n,text\r\n" + body)
    write_file(tmp_path, "in/empty.csv", "")
    write_file(tmp_path, "in/notes.txt", "a\nb\n")
    store, topic = make_sinks(spark, tmp_path)
    for _ in range(2):
        with Scratch(spark) as scratch:
            upload_inputs = read_uploads(
                scratch, [str(tmp_path / "in")], "notes", ChunkSettings(chunk_size=1)
            )
            result = upload_chunks(*upload_inputs, store, topic, BASE_URL)
        contents = read_stored_chunks(tmp_path / "chunks")
        assert (
            b"".join(chunk.removeprefix(b"n,text\n") for chunk in contents)
            == f"{body}\n".encode()
        )
    assert [abs(len(chunk) - 2**20) < 100 for chunk in contents] == [True, True, False]
    assert_rows_equal(
        result.receipts.select("total_chunks", "chunk_unit"), [(0, "MB"), (3, "MB")]
    )
    assert_rows_equal(
        result.refused.select("file_name", "reason"), [("notes.txt", "not_csv")]
    )
    integrity_df = chunks.check_chunk_integrity(
        get_valid_events(topic.read()), store.fetch(store.files())
    )
    assert_rows_equal(
        integrity_df.select("chunk_id", "intact"), [(1, True), (2, True), (3, True)]
    )


def test_read_uploads_raises_on_skipped_duplicate_or_missing_files(spark, tmp_path):
    write_file(tmp_path, "a.csv", "h\n1\n")
    write_file(tmp_path, "_hidden.csv", "h\n1\n")
    with Scratch(spark) as scratch:
        with pytest.raises(InputError, match="_hidden.csv"):
            read_uploads(scratch, [f"{tmp_path}/*.csv"], "taxi")
        with pytest.raises(InputError, match="read 8 bytes"):
            read_uploads(scratch, [f"{tmp_path}/a.csv", f"{tmp_path}/a*"], "taxi")
        with pytest.raises(InputError, match="no file"):
            read_uploads(scratch, [f"{tmp_path}/*.tsv"], "taxi")


def test_no_events_are_published_when_chunk_write_fails(spark, tmp_path):
    write_file(tmp_path, "chunks/u", "a file where the upload's folder should be")
    store, topic = make_sinks(spark, tmp_path)
    with pytest.raises(PySparkException):
        upload_chunks(
            make_df(spark, REQUEST_SCHEMA, [request("u")]),
            upload_lines(spark, u=["h", "1"]),
            store,
            topic,
            BASE_URL,
        )
    assert topic.read().isEmpty()


@pytest.mark.parametrize(
    ("limits", "reason"),
    [
        (UploadLimits(), None),
        (UploadLimits(2, 3), None),
        (UploadLimits(1, 2), "too_large"),
        (UploadLimits(None, 2), "too_many_chunks"),
    ],
)
def test_each_upload_limit_can_be_disabled(spark, limits, reason):
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        [request("u", chunk_type="rows", chunk_rows=1, declared_bytes=2 * 2**20)],
    )
    assert (
        validate_requests(
            requests_df, upload_lines(spark, u=["h", "1", "2", "3"]), limits
        )
        .first()
        .reason
        == reason
    )


def test_publishing_orphan_chunk_events_skips_only_invalid_filenames(spark, tmp_path):
    write_file(tmp_path, "chunks/u/lost_property_2_17.csv", "a,b\n1,2\n")
    write_file(tmp_path, "chunks/u/readme", "")
    store, topic = make_sinks(spark, tmp_path)
    publish_stored_chunk_events(
        describe_stored_chunks(store.fetch(store.files())), topic, "/chunks", BASE_URL
    )
    events_df = get_valid_events(topic.read())
    assert_rows_equal(
        events_df.select("dataset_name", "chunk_id", "row_count", "headers"),
        [("lost_property", 2, 1, ["a", "b"])],
    )
    assert_rows_equal(
        chunks.find_orphan_files(store.files(), events_df).select("filename"),
        [("readme",)],
    )


def test_content_id_depends_only_on_dataset_and_line_sequence(spark):
    contents = {
        "first": ["h", "a", "b"],
        "swapped": ["h", "b", "a"],
        "longer": ["h", "a", "b", "b", "b"],
        "blank": [""],
    }
    lines_df = upload_lines(spark, **contents).union(
        upload_lines(spark, 10**10, same=contents["first"], elsewhere=contents["first"])
    )
    requests = [
        *map(request, [*contents, "same", "none", "none again"]),
        request("elsewhere", dataset_name="Taxi"),
    ]
    result_df = compute_content_ids(make_df(spark, REQUEST_SCHEMA, requests), lines_df)
    assert_rows_equal(
        result_df.filter("is_repeat").select("upload_id", "first_upload_id"),
        [("same", "first"), ("none again", "none")],
    )


def test_reassembly_check_detects_missing_changed_and_reordered_rows(spark):
    chunks_by_upload = {
        "whole": ["h\n1\n\n", "h\n3"],
        "lost": ["h\n1\n\n"],
        "changed": ["h\n1\n2\n", "h\n3\n"],
        "reordered": ["h\n3\n", "h\n1\n\n"],
        "absent": [],
    }
    files = [
        (upload_id, f"d_{n}_0.csv", text)
        for upload_id, texts in chunks_by_upload.items()
        for n, text in enumerate(texts, 9)
    ]
    result_df = check_reassembly(
        make_df(spark, REQUEST_SCHEMA, list(map(request, chunks_by_upload))),
        upload_lines(spark, **dict.fromkeys(chunks_by_upload, ["h", "1", "", "3"])),
        make_df(spark, "upload_id string, filename string, csv_text string", files),
    )
    row_counts = {"lost": 2, "absent": 0}
    assert_rows_equal(
        result_df,
        [
            (upload_id, 3, row_counts.get(upload_id, 3), upload_id == "whole")
            for upload_id in chunks_by_upload
        ],
    )


def test_upload_identity(spark, snapshot_dir):
    result_df = uploads.upload_identity(spark, snapshot_dir)
    assert_tables_equal(
        result_df.drop("content_id"),
        run_sql(uploads_sql.REPEATED_UPLOADS, snapshot_dir),
    )
    assert result_df.filter(
        "content_id NOT RLIKE '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'"
    ).isEmpty()


def test_quarantine_includes_every_line_of_malformed_record(spark):
    lines_df = upload_lines(
        spark, u=["a,b", '1,"two', 'lines"', '"too', 'short"', '1,"open', "to the end"]
    )
    assert_rows_equal(
        find_malformed_lines(lines_df).select("first_line_no", "fault", "line_text"),
        [
            (3, "too_few_fields", '"too'),
            (3, "too_few_fields", 'short"'),
            (5, "unclosed_quote", '1,"open'),
            (5, "unclosed_quote", "to the end"),
        ],
    )
