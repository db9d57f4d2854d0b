"""Builders for small test inputs. All trips, events and corrupt files are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import trips
from quayside.sources.snapshot import EXPORTS
from quayside.sources.topic import MESSAGE_SCHEMA
from quayside.sources.uploads import LINE_SCHEMA

NOW = datetime(2025, 10, 20)
TRIP_HEADER = ",".join(trips.RAW_COLUMNS)


def table(schema: str, rows: list[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), schema)


def make_raw_trip(day: int = 1, minute: int = 0, **values: str | None) -> dict:
    """Build a valid raw trip with string values. Vary ``day`` and ``minute`` to get distinct trip keys."""
    defaults = dict.fromkeys(trips.RAW_COLUMNS, "1") | {
        "tpep_pickup_datetime": f"2025-10-{day:02} 08:{minute:02}:00",
        "tpep_dropoff_datetime": f"2025-10-{day:02} 09:{minute:02}:00",
        "store_and_fwd_flag": "N",
    }
    return defaults | values


def make_trip_csv_line(day: int = 1, minute: int = 0, **values: str | None) -> str:
    return ",".join(
        value or "" for value in make_raw_trip(day, minute, **values).values()
    )


def landed(
    spark: SparkSession, records: list[dict], upload_id: str = "u", hour: int = 0
) -> DataFrame:
    metadata = {
        "upload_id": upload_id,
        "chunk_id": 1,
        "landed_at": datetime(2025, 10, 10, hour),
    }
    return make_df(
        spark,
        trips.LANDED_SCHEMA,
        [
            metadata | {"row_no": row_no} | record
            for row_no, record in enumerate(records, 1)
        ],
    )


def upload_lines(spark: SparkSession, step: int = 1, **uploads: list[str]) -> DataFrame:
    rows = [
        (upload_id, index * step, line)
        for upload_id, lines in uploads.items()
        for index, line in enumerate(lines)
    ]
    return make_df(spark, LINE_SCHEMA, rows).repartition(3)


def request(upload_id: str, **values: object) -> dict:
    return {
        "upload_id": upload_id,
        "file_name": "trips.csv",
        "dataset_name": "taxi",
        "received_at": NOW,
    } | values


def make_event(upload_id: str = "u", chunk_id: int = 1, **values: object) -> dict:
    return {
        "upload_id": upload_id,
        "dataset_name": "taxi",
        "chunk_id": chunk_id,
        "filename": f"taxi_{chunk_id}_0.csv",
        "chunk_size_mb": 0.5,
        "row_count": 10,
        "file_path": None,
        "headers": ["a", "b"],
        "published_at": "2025-10-10T00:00:00.000001",
        "api_endpoint": "http://uploads.example/download",
    } | values


def make_message(offset: int, value: dict | str | None, sent_hour: int = 0) -> tuple:
    return (
        0,
        offset,
        datetime(2025, 10, 10, sent_hour),
        None,
        json.dumps(value) if isinstance(value, dict) else value,
    )


def make_messages_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, MESSAGE_SCHEMA, list(rows)).coalesce(1)


def make_parquet_bytes(
    records: list[dict], row_group_size: int | None = None, **column_types: pa.DataType
) -> bytes:
    """Serialize records as a raw Parquet file. Columns are strings unless overridden in ``column_types``."""
    column_names = list(records[0]) if records else trips.RAW_COLUMNS
    columns = {
        name: pa.array([record[name] for record in records], pa.string())
        for name in column_names
    }
    typed_table = pa.table(
        {
            name: values.cast(column_types.get(name, pa.string()))
            for name, values in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    pq.write_table(typed_table, sink, row_group_size=row_group_size)
    return sink.getvalue().to_pybytes()


def corrupt_parquet_page(content: bytes, column: str) -> bytes:
    """Return a copy of the Parquet file with the first page of ``column`` corrupted."""
    metadata = pq.read_metadata(pa.BufferReader(content))
    page_offset = (
        metadata.row_group(0)
        .column(metadata.schema.names.index(column))
        .dictionary_page_offset
    )
    return content[:page_offset] + b"\xff" * 12 + content[page_offset + 12 :]


def write_file(base_dir: Path, key: str, content: bytes | str) -> Path:
    path = base_dir / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def list_data_files(table_dir: str | Path) -> dict[str, set[str]]:
    """Return a table's data file names, grouped by partition directory."""
    return {
        partition.name: {file.name for file in partition.glob("*.parquet")}
        for partition in Path(table_dir).glob("*=*")
    }


def write_snapshot(snapshot_dir: Path, exports: dict[str, list]) -> str:
    """Write a snapshot of the given rows and return its path. Omitted exports are written empty."""
    for name, schema in EXPORTS.items():
        pq.write_table(
            table(schema, exports.get(name, [])), snapshot_dir / f"{name}.parquet"
        )
    return str(snapshot_dir)
