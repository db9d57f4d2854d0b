"""Shared DuckDB SQL fragments. This module deliberately imports nothing from the Spark code."""

KEY_COLUMNS = (
    "pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, vendor_id"
)
AMOUNT_COLUMNS = "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"
VALUE_COLUMNS = f"passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, payment_type, {AMOUNT_COLUMNS}"
TRIP_COLUMNS = (
    "vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, "
    f"store_and_fwd_flag, pu_location_id, do_location_id, payment_type, {AMOUNT_COLUMNS}"
)
RAW_COLUMNS = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, "
    f"store_and_fwd_flag, pulocationid, dolocationid, payment_type, {AMOUNT_COLUMNS}"
)
BRONZE_COLUMNS = f"{TRIP_COLUMNS}, ingestion_timestamp"
ARRIVAL_ORDER = "landed_at, upload_id, chunk_id, row_no"
LOAD_TIME = "TIMESTAMP '2025-10-20'"


def render_per_column(template: str, columns: str, separator: str = ", ") -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns.split(", "))


def key_join_condition(
    left: str, right: str, equality_op: str = "IS NOT DISTINCT FROM"
) -> str:
    """Build a join condition on the trip key, null-safe by default."""
    return render_per_column(f"{left}.@ {equality_op} {right}.@", KEY_COLUMNS, " AND ")


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def finite_sum(column: str) -> str:
    """Return SQL that sums a column's finite values, defaulting to 0."""
    return f"coalesce(sum({column}::DOUBLE) FILTER (isfinite({column})), 0)"


def as_int(expr: str) -> str:
    """Return SQL that parses a string as an integer."""
    return rf"try_cast(regexp_extract({expr}, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)"


def as_float(expr: str) -> str:
    """Return SQL that parses a string as a 32-bit float."""
    pattern = r"(?i)^\s*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity))\s*$"
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS FLOAT)"


def as_timestamp(expr: str) -> str:
    """Return SQL that parses a string as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN try_cast({expr} AS TIMESTAMP) END"


def cleaned(
    raw_relation: str,
    passthrough_columns: str = ARRIVAL_ORDER,
    load_time: str = LOAD_TIME,
) -> str:
    """Build a query that cleans raw string columns and casts them to the trip schema."""

    def parse_code(column: str) -> str:
        return f"CASE WHEN {column} IS NULL THEN -1 ELSE {as_int(column)} END"

    return f"""
        SELECT {passthrough_columns},
            {parse_code("vendorid")} AS vendor_id,
            {as_timestamp("tpep_pickup_datetime")} AS pickup_datetime,
            {as_timestamp("tpep_dropoff_datetime")} AS dropoff_datetime,
            greatest({as_int("passenger_count")}, 0) AS passenger_count,
            greatest({as_float("trip_distance")}, 0) AS trip_distance,
            {parse_code("ratecodeid")} AS rate_code_id,
            upper(trim(coalesce(store_and_fwd_flag, 'N'), ' ')) AS store_and_fwd_flag,
            {parse_code("pulocationid")} AS pu_location_id,
            {parse_code("dolocationid")} AS do_location_id,
            {parse_code("payment_type")} AS payment_type,
            {render_per_column("coalesce(" + as_float("@") + ", 0) AS @", AMOUNT_COLUMNS)},
            {load_time} AS ingestion_timestamp
        FROM {raw_relation}
        WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    """


def select_latest(
    raw_relation: str, order_columns: str = ARRIVAL_ORDER, load_time: str = LOAD_TIME
) -> str:
    """Build a query that selects the latest cleaned record for each trip."""
    return f"""
        SELECT * FROM ({cleaned(raw_relation, order_columns, load_time)})
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {render_per_column("@ DESC", order_columns)}) = 1
    """


def select_upserted(
    target: str, source: str, equality_op: str = "IS NOT DISTINCT FROM"
) -> str:
    """Build a query for the result of a bronze upsert. Each source row appears once per match, or once if unmatched."""
    return f"""
        SELECT {render_per_column("s.@", BRONZE_COLUMNS)} FROM {target} s ANTI JOIN {source} c ON {key_join_condition("s", "c", equality_op)}
        UNION ALL
        SELECT {render_per_column("c.@", BRONZE_COLUMNS)} FROM {source} c LEFT JOIN {target} s ON {key_join_condition("s", "c", equality_op)}
    """


def parse_csv_record(record: str) -> str:
    """Return SQL that splits a CSV record into a list of values. An unclosed quote extends to the end of the record."""
    return f"""list_transform(
        regexp_extract_all(',' || {record}, ',((?:[^",]|"[^"]*("|$))*)', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    )"""


HAS_NULL_KEY = "(" + render_per_column("@ IS NULL", KEY_COLUMNS, " OR ") + ")"
RAW_BY_HEADER = render_per_column(
    "fields[list_position(list_transform(header, lambda name: lower(name)), '@')] AS @",
    RAW_COLUMNS,
)
CLEANED_CTE = f"cleaned AS ({cleaned('raw_trips')})"
LATEST_CTE = f"latest AS ({select_latest('raw_trips')})"

_REQUIRED_FIELDS = "upload_id, dataset_name, chunk_id, filename, chunk_size_mb, row_count, headers, published_at, api_endpoint"
_EVENT_FIELDS = _REQUIRED_FIELDS.replace("headers", "file_path, headers")
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
_STRING_FIELDS = "upload_id, dataset_name, filename, file_path, api_endpoint"

# Defines ``messages`` (deduplicated and parsed), ``valid`` (valid events) and ``current`` (latest event per chunk).
EVENTS_CTE = rf"""
    documents_sent AS (
        SELECT DISTINCT *,
            CASE WHEN json_valid(msg_value) THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS j
        FROM chunk_events
    ),
    typed_messages AS (
        SELECT *,
            {render_per_column("CASE WHEN json_type(j, '$.@') = 'VARCHAR' THEN j ->> '@' END AS @", _STRING_FIELDS)},
            {render_per_column("CASE WHEN json_type(j, '$.@') LIKE '%BIGINT' THEN try_cast(j ->> '@' AS BIGINT) END AS @",
                  "chunk_id, row_count")},
            CASE WHEN json_type(j, '$.chunk_size_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (j ->> 'chunk_size_mb')::DOUBLE END AS chunk_size_mb,
            CASE WHEN json_type(j, '$.headers') = 'ARRAY' AND ['VARCHAR'] @> json_type(j, '$.headers[*]')
                THEN j ->> '$.headers[*]' END AS headers,
            CASE WHEN regexp_full_match(j ->> 'published_at', '{_ISO_TIMESTAMP_PATTERN}')
                THEN try_cast(j ->> 'published_at' AS TIMESTAMP) END AS published_at
        FROM documents_sent
    ),
    messages AS (
        SELECT *,
            CASE {render_per_column("WHEN (j ->> '@') IS NULL THEN '@'", _REQUIRED_FIELDS, " ")} END AS missing,
            CASE {render_per_column("WHEN (j ->> '@') IS NOT NULL AND @ IS NULL THEN '@'", _EVENT_FIELDS, " ")} END AS mistyped
        FROM typed_messages
    ),
    valid AS (SELECT * FROM messages WHERE missing IS NULL AND mistyped IS NULL),
    current AS (
        SELECT *, count(*) OVER (PARTITION BY upload_id, chunk_id) AS message_count FROM valid
        QUALIFY row_number() OVER (
            PARTITION BY upload_id, chunk_id ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC
        ) = 1
    )
"""

# Defines ``file_records`` (the header is record 0), ``file_fields`` and ``file_columns`` over the chunk store.
CHUNK_CONTENTS_CTE = rf"""
    split_files AS (
        SELECT upload_id, filename, saved_at, list_filter(
            list_transform(
                regexp_extract_all(csv_text, '(?:[^"\n]|"[^"]*"?)+'), lambda r: regexp_replace(r, '\r$', '')
            ),
            lambda r: r != ''
        ) AS records
        FROM chunk_files
    ),
    file_records AS (
        SELECT upload_id, filename, saved_at, place - 1 AS record_no,
            {parse_csv_record("first_record")} AS header, {parse_csv_record("record")} AS fields
        FROM (
            SELECT upload_id, filename, saved_at, records[1] AS first_record, unnest(records) AS record,
                generate_subscripts(records, 1) AS place
            FROM split_files
        )
    ),
    file_fields AS (
        SELECT upload_id, filename, record_no, column_no::INTEGER AS column_no, header[column_no] AS column_name,
            fields[column_no] AS field_text
        FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM file_records)
    ),
    file_columns AS (
        SELECT upload_id, filename, column_no, column_name, max(record_no) AS records, count(v) AS filled,
            CASE
                WHEN bool_and(is_whole) AND count(try_cast(v AS INTEGER)) = count(v) THEN 'int'
                WHEN bool_and(is_whole) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
                WHEN count(v) > 0 AND count({as_timestamp("v")}) = count(v) THEN 'timestamp'
                ELSE 'string'
            END AS inferred_type
        FROM (
            SELECT *, CASE WHEN record_no > 0 THEN field_text END AS v, regexp_full_match(v, '[+-]?\d+') AS is_whole
            FROM file_fields
        )
        GROUP BY ALL
    )
"""
