"""Taxi trip schemas, cleaning rules, key columns and deduplication order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lpad, shiftright, struct

from quayside.functions.clock import hour_start, seconds_between, timestamp_literal
from quayside.operators.cleaning import (
    amount_rule,
    clean,
    code_rule,
    flag_rule,
    timestamp_rule,
    quantity_rule,
)
from quayside.operators.dedup import latest_per_key
from quayside.operators.ordered import SEGMENT_BITS

DATASET = "taxi"

# Monetary columns, in table order.
AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

# Cleaning rules that map raw columns to bronze columns, in table order.
COLUMN_RULES = (
    code_rule("vendorid", "vendor_id"),
    timestamp_rule("tpep_pickup_datetime", "pickup_datetime"),
    timestamp_rule("tpep_dropoff_datetime", "dropoff_datetime"),
    quantity_rule("passenger_count", "int"),
    quantity_rule("trip_distance", "float"),
    code_rule("ratecodeid", "rate_code_id"),
    flag_rule("store_and_fwd_flag"),
    code_rule("pulocationid", "pu_location_id"),
    code_rule("dolocationid", "do_location_id"),
    code_rule("payment_type", "payment_type"),
    *(amount_rule(name) for name in AMOUNT_COLUMNS),
)

# The v2 trip file schema adds an airport fee.
DATASET_V2 = "taxi_v2"
AIRPORT_FEE_RULE = amount_rule("airport_fee")

# Natural key of a trip. Amounts are excluded, so a fare and its reversal share the same key.
KEY_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "vendor_id",
)

ROUTE_COLUMNS = ("pu_location_id", "do_location_id")
RAW_COLUMNS = tuple(rule.source for rule in COLUMN_RULES)
COLUMNS = tuple(rule.target for rule in COLUMN_RULES)
VALUE_COLUMNS = tuple(name for name in COLUMNS if name not in KEY_COLUMNS)
BRONZE_COLUMNS = (*COLUMNS, "ingestion_timestamp")

# Source position and arrival order of landed records. Deduplication keeps the latest record per trip.
POSITION_COLUMNS = ("upload_id", "chunk_id", "row_no")
ARRIVAL_ORDER = ("landed_at", *POSITION_COLUMNS)

# Lineage that every file loader stores with a trip: the record's arrival order and its raw source file.
LINEAGE_ORDER = ("arrived_at", "arrival_key", "row_no")
LINEAGE_COLUMNS = (*LINEAGE_ORDER, "data_source")

LANDED_SCHEMA = (
    "upload_id string, chunk_id bigint, row_no bigint, landed_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in RAW_COLUMNS)
)
BRONZE_SCHEMA = (
    ", ".join(f"{rule.target} {rule.data_type}" for rule in COLUMN_RULES)
    + ", ingestion_timestamp timestamp_ntz"
)


def pickup_day() -> Column:
    """Return the pickup date used to partition trips, or null if the pickup time could not be parsed."""
    return col("pickup_datetime").cast("date").alias("pickup_day")


def landing_day() -> Column:
    """Return the date a record landed in the raw zone."""
    return col("landed_at").cast("date").alias("landing_day")


def duration_seconds() -> Column:
    """Return the number of seconds from pickup to drop-off."""
    return seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def arrival_bucket_columns() -> list[Column]:
    """Return arrival-order buckets used to spread the records of a hot trip key across tasks."""
    chunk_segment = shiftright("row_no", SEGMENT_BITS).alias("part")
    return [
        hour_start(col("landed_at")),
        struct("landed_at", "upload_id", "chunk_id", chunk_segment),
    ]


def cleaned(
    raw_df: DataFrame,
    passthrough_columns: Sequence[str] = ARRIVAL_ORDER,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Return ``passthrough_columns`` and the typed trip ``columns``, dropping records missing either timestamp."""
    return clean(raw_df, COLUMN_RULES, passthrough_columns).select(
        *passthrough_columns, *columns
    )


def get_latest_trips(raw_df: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Return the latest cleaned record per trip, with its arrival columns. ``columns`` must include the key."""
    return latest_per_key(
        cleaned(raw_df, ARRIVAL_ORDER, columns), KEY_COLUMNS, ARRIVAL_ORDER
    )


def with_ingestion_timestamp(trips_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the ingestion timestamp. The caller supplies it so that all tasks and retries write the same value."""
    return trips_df.withColumn("ingestion_timestamp", timestamp_literal(loaded_at))


def with_lineage(
    df: DataFrame, arrived_at_column: str, *file_order_columns: str
) -> DataFrame:
    """Add the remaining ``LINEAGE_COLUMNS`` to file records. ``file_order_columns`` break ties in arrival time.

    The tie-breakers are strings or counts. Counts are zero-padded so that they sort correctly as strings.
    """
    dtypes = dict(df.dtypes)
    key_parts = [
        col(name) if dtypes[name] == "string" else lpad(name, 19, "0")
        for name in file_order_columns
    ]
    return df.withColumns(
        {"arrived_at": col(arrived_at_column), "arrival_key": array(*key_parts)}
    )


def filter_known_pickups(trips_df: DataFrame) -> DataFrame:
    """Keep trips with a known pickup time and zone."""
    return trips_df.filter("pickup_datetime IS NOT NULL AND pu_location_id > 0")


def filter_known_routes(trips_df: DataFrame) -> DataFrame:
    """Keep trips with known pickup and drop-off zones."""
    return trips_df.filter("pu_location_id > 0 AND do_location_id > 0")
