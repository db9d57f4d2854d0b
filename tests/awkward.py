"""A small snapshot in which nearly every row is an edge case. All data, including malformed values, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from quayside import trips
from tests.builders import (
    TRIP_HEADER,
    make_event,
    make_raw_trip,
    request,
    make_trip_csv_line,
)

UPLOAD_IDS = ["a", "B", "é", "\U0001f695", "～", "..", "x/y", ""]
# DST edge cases: 2025-03-09 02:30 does not exist in the test session's time zone, and 2025-11-02 01:30 occurs twice.
VALID_TIMESTAMPS = [
    "2025-10-04 00:00:00",
    "2025-10-12 23:59:59",
    "2025-03-09 02:30:00",
    "2025-11-02 01:30:00",
    "1500-01-01 00:00:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-10-04 24:00:00",
    "2025-10-04 00:00:00\n",
    "0000-01-01 00:00:00",
]
NUMERIC_STRINGS = [
    None,
    "",
    "1",
    "1.9",
    " 2 ",
    "-1",
    "-0.0",
    "-0.5",
    "12.5",
    "-12.5",
    "1e2",
    "NaN",
    "-inf",
    "1f",
    "0x1p3",
    "1.2.3",
]


def make_edge_case_exports() -> dict[str, list]:
    """Build the rows for every export except the raw objects."""
    rng = random.Random(7)
    uploads = _make_upload_texts(rng)
    return {
        "raw_trips": _make_landed_trips(rng),
        "bronze_trips": _make_stored_trips(rng),
        "upload_lines": [
            (
                upload_id,
                (index - 2) * 5_000_000_007 if upload_id == "B" else index * 4000,
                line,
            )
            for upload_id, lines in uploads.items()
            for index, line in enumerate(lines)
        ],
        "upload_requests": _make_requests(),
        "chunk_files": [
            (
                upload_id,
                f"taxi_{chunk_id}_0.csv",
                datetime(2025, 10, 19) - timedelta(microseconds=chunk_id - 1),
                text,
            )
            for upload_id, lines in uploads.items()
            for chunk_id, text in enumerate(_make_chunk_texts(lines), 1)
        ]
        + [
            ("a", "notes.txt", datetime(2025, 10, 1), "\n\n"),
            ("z", "a_b_007_1.csv", datetime(2025, 10, 1), "h"),
        ],
        "chunk_events": _make_messages(rng),
        "upload_ledger": [
            (
                index,
                upload_id,
                "taxi",
                status,
                total,
                datetime(2025, 10, 1),
                datetime(2025, 10, 2),
            )
            for index, (upload_id, status, total) in enumerate(
                [
                    ("a", "processing", 2),
                    ("B", "completed", 9),
                    ("é", "processing", 0),
                    ("gone", "processing", 3),
                ]
            )
        ],
    }


def _make_dirty_trip(rng: random.Random) -> dict:
    return make_raw_trip(
        tpep_pickup_datetime=rng.choice(VALID_TIMESTAMPS * 3 + INVALID_TIMESTAMPS),
        tpep_dropoff_datetime=rng.choice(VALID_TIMESTAMPS[:2] * 6 + INVALID_TIMESTAMPS),
        vendorid=rng.choice(["1", "1.0", "1e2", None]),
        store_and_fwd_flag=rng.choice(["N"] * 9 + [None, " y ", "", "ñ\t"]),
        total_amount=rng.choice(NUMERIC_STRINGS),
        **{
            rng.choice(
                ["passenger_count", "trip_distance", "fare_amount", "payment_type"]
            ): rng.choice(NUMERIC_STRINGS)
        },
    )


def _make_landed_trips(rng: random.Random) -> list[dict]:
    unique_trips = [
        make_raw_trip(day=20),
        make_raw_trip(
            tpep_pickup_datetime="2025-10-21 00:00:00",
            tpep_dropoff_datetime=VALID_TIMESTAMPS[0],
        ),
    ]
    return [
        trip
        | {
            "upload_id": "é",
            "chunk_id": 9,
            "row_no": row_index,
            "landed_at": datetime(2025, 10, 11),
        }
        for row_index, trip in enumerate(unique_trips)
    ] + [
        _make_dirty_trip(rng)
        | {
            "upload_id": upload_id,
            "chunk_id": chunk_id,
            "row_no": row_index * 5000,
            "landed_at": datetime(2025, 10, 11 + chunk_id),
        }
        for upload_id in UPLOAD_IDS[:5]
        for chunk_id in (1, 2, 4)
        for row_index in range(10 + 10 * (upload_id == UPLOAD_IDS[3]) + chunk_id % 2)
    ]


def _make_stored_trips(rng: random.Random) -> list[dict]:
    def make_trip() -> dict:
        pickup = datetime.fromisoformat(rng.choice(VALID_TIMESTAMPS))
        jitter = [
            timedelta(seconds=rng.choice([0, 0, 0, 0, -5, 5, 5.000001, 10, 16]))
            for _ in range(2)
        ]
        return dict.fromkeys(trips.BRONZE_COLUMNS, 1) | {
            "pickup_datetime": rng.choice([pickup + jitter[0]] * 9 + [None]),
            "dropoff_datetime": datetime.fromisoformat(rng.choice(VALID_TIMESTAMPS[:2]))
            + jitter[1],
            "vendor_id": rng.choice([1, 1, -1, None]),
            "payment_type": rng.choice([1, None]),
            "store_and_fwd_flag": rng.choice(["N", "\U0001f695", "～"]),
            "total_amount": rng.choice([7.0, 7.004, 0.0, -12.5, math.nan, math.inf]),
            "fare_amount": rng.choice([1.0, 1.0, 0.0, 12.5]),
            "ingestion_timestamp": datetime(2025, 10, rng.choice([1, 2])),
        }

    rows = [make_trip() for _ in range(200)]
    restated_key = {
        "pickup_datetime": datetime(2025, 10, 21),
        "dropoff_datetime": datetime(2025, 10, 4),
        "vendor_id": 1,
    }
    special_cases = [
        make_trip() | restated_key,
        make_trip() | restated_key,
        make_trip() | {"pickup_datetime": datetime(2025, 10, 8)},
    ]
    return rows + rows[:20] + special_cases


def _make_upload_texts(rng: random.Random) -> dict[str, list[str]]:
    def make_lines(count: int) -> list[str]:
        return [
            make_trip_csv_line(**_make_dirty_trip(rng)).replace("\n", "")
            for _ in range(count)
        ]

    return {
        "a": [
            TRIP_HEADER.upper(),
            *make_lines(20),
            "",
            TRIP_HEADER,
            "1,2",
            make_trip_csv_line(2) + ",surplus",
        ],
        "B": [f" {TRIP_HEADER}\t\r", *(line + "\r" for line in make_lines(105)), "\r"],
        "é": [
            'id,"two',
            'lines"',
            '1,"a ""b"",',
            "",
            'c"',
            ' id,"two',
            'lines" ',
            '"",é' + "é" * 20000,
            "x" * 40000,
            ",",
        ],
        "..": [
            "",
            "\r",
            "n,big,when,",
            "+1,2147483648,2025-03-09 02:30:00",
            "-0,1,",
            " ",
            "007,.5e1,2025-02-30 00:00:00",
        ],
        "x/y": [
            "tpep_dropoff_datetime,TPEP_pickup_datetime",
            f'{VALID_TIMESTAMPS[0]},"{VALID_TIMESTAMPS[2]}"',
        ],
        "": ["a,b", "1,2", '3,"never closed', "4,5"],
        "header only": ["a,b"],
    }


def _make_chunk_texts(lines: list[str]) -> list[str]:
    parseable_lines = [line for line in lines if "never closed" not in line]
    return ["\n".join(parseable_lines) + "\n", "\n".join(parseable_lines[:5]), ""]


def _make_requests() -> list[dict]:
    return [
        request(
            "a",
            chunk_type="rows",
            chunk_rows=7,
            received_at=datetime(2025, 3, 9, 2, 30, 0, 999999),
        ),
        request("B", chunk_type="rows", chunk_rows=-3),
        request("é", chunk_size=0, dataset_name="../up"),
        request("..", chunk_type="rows", chunk_rows=2, declared_bytes=5000 * 2**20),
        request(
            "x/y",
            chunk_type="size",
            chunk_size=2**31 - 1,
            declared_bytes=5000 * 2**20 + 1,
        ),
        request("", chunk_type="Rows"),
        request("header only"),
        request("no lines", file_name="trips.csv "),
        request("no lines either", file_name=".csv"),
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    def make_valid_event() -> dict:
        chunk_id = rng.choice([1, 1, 2, 2, 3, 4, 0, -1, 9000, 2**40])
        return make_event(
            rng.choice([*UPLOAD_IDS, "header only"]),
            chunk_id,
            dataset_name=rng.choice(["taxi"] * 4 + ["Taxi", "../up"]),
            filename=f"taxi_{rng.choice([chunk_id, chunk_id, 1, 2, 3])}_0.csv",
            row_count=rng.choice([0, 4, 10, 11]),
            headers=rng.choice([["a", "b"], ["b", "a"], ["a,b"], [], ["a", "c", "c"]]),
            published_at=rng.choice(
                ["2025-10-11T22:00:00", "2025-10-11T21:59:59.9", "2025-03-09T02:30:00"]
            ),
        )

    malformed_payloads = [
        None,
        "",
        "[]",
        json.dumps(make_event()) + "x",
        json.dumps(make_event(chunk_id="3")),
        json.dumps(make_event(filename=None)),
    ]
    payloads = [json.dumps(make_valid_event()) for _ in range(150)] + malformed_payloads
    rows = [
        (i % 3, i // 3, datetime(2025, 10, 10, rng.randrange(6)), None, payload)
        for i, payload in enumerate(payloads)
    ]
    return rows + rows[::9]
