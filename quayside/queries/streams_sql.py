"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from quayside.queries.common_sql import (
    ARRIVAL_ORDER,
    BRONZE_COLUMNS,
    CHUNK_CONTENTS_CTE,
    CLEANED_CTE,
    EVENTS_CTE,
    KEY_COLUMNS,
    LATEST_CTE,
    RAW_BY_HEADER,
    finite_sum,
    select_latest,
    select_upserted,
)

STREAM_CONSUME_EVENTS = f"""
    WITH {EVENTS_CTE}
    SELECT topic_partition, topic_offset, msg_key, upload_id, dataset_name, chunk_id, api_endpoint FROM messages
"""

STREAM_VALIDATE_EVENTS = f"""
    WITH {EVENTS_CTE}
    SELECT topic_partition, topic_offset, missing IS NULL AND mistyped IS NULL AS is_valid,
        CASE WHEN j IS NULL THEN 'not_json_object' WHEN missing IS NOT NULL THEN 'missing_field'
            WHEN mistyped IS NOT NULL THEN 'wrong_type' END AS reason,
        CASE WHEN j IS NOT NULL THEN coalesce(missing, mistyped) END AS bad_field
    FROM messages
"""

STREAM_DEDUP_EVENTS = f"""
    WITH {EVENTS_CTE}
    SELECT upload_id, chunk_id, dataset_name, filename, chunk_size_mb, row_count, published_at, message_count
    FROM current
"""

STREAM_UPLOAD_PROGRESS = f"""
    WITH {EVENTS_CTE},
    ranked AS (
        SELECT *, count(*) FILTER (chunk_id >= 1) OVER (PARTITION BY upload_id ORDER BY chunk_id) AS place FROM current
    )
    SELECT upload_id, count(*) AS chunks_seen, sum(row_count)::BIGINT AS rows_announced,
        count(*) FILTER (chunk_id >= 1 AND chunk_id = place) AS contiguous_through,
        max(l.total_chunks)::BIGINT AS total_chunks, contiguous_through >= max(l.total_chunks) AS fully_announced
    FROM ranked LEFT JOIN upload_ledger l USING (upload_id) GROUP BY upload_id
"""

STREAM_HOURLY_THROUGHPUT = f"""
    WITH {EVENTS_CTE}, first_events AS (
        SELECT * FROM valid
        QUALIFY row_number() OVER (PARTITION BY upload_id, chunk_id ORDER BY sent_at, topic_partition, topic_offset) = 1
    )
    SELECT dataset_name, date_trunc('hour', published_at) AS hour_start, count(*) AS chunk_count,
        count(DISTINCT upload_id) AS upload_count, sum(row_count)::BIGINT AS row_sum, sum(chunk_size_mb) AS mb_sum
    FROM first_events GROUP BY ALL
"""

STREAM_HEADER_CHANGES = f"""
    WITH {EVENTS_CTE},
    layouts AS (
        SELECT dataset_name, coalesce(array_to_string(headers, ','), '') AS header_line,
            min(published_at) AS first_seen_at, count(DISTINCT upload_id) AS upload_count
        FROM valid GROUP BY ALL
    ),
    versions AS (
        SELECT *, row_number() OVER in_order AS version_no, list_distinct(string_split(header_line, ',')) AS present,
            lag(present) OVER in_order AS previous
        FROM layouts
        WINDOW in_order AS (PARTITION BY dataset_name ORDER BY first_seen_at, header_line)
    )
    SELECT dataset_name, version_no::INTEGER AS version_no, header_line, first_seen_at, upload_count,
        if(version_no > 1, len(present) - len(list_intersect(present, previous)), NULL)::INTEGER AS added_count,
        (len(previous) - len(list_intersect(present, previous)))::INTEGER AS removed_count
    FROM versions
"""

STREAM_OVERDUE_CHUNKS = f"""
    WITH {EVENTS_CTE}
    SELECT upload_id, chunk_id, announced_at, announced_at + INTERVAL 2 HOURS AS due_at, landed_at
    FROM (
        SELECT upload_id, chunk_id, min(published_at) AS announced_at
        FROM valid WHERE dataset_name = 'taxi' GROUP BY ALL
    )
    LEFT JOIN (SELECT upload_id, chunk_id, min(landed_at) AS landed_at FROM raw_trips GROUP BY ALL)
        USING (upload_id, chunk_id)
    WHERE landed_at IS NULL OR landed_at > due_at
"""


def _escape_key_segment(column: str) -> str:
    """Build SQL to escape a value as an object key segment. Values already containing escape sequences are unsupported."""
    escaped = f"replace(replace({column}, '/', '%2F'), chr(0), '%00')"
    return f"CASE {column} WHEN '' THEN '%' WHEN '.' THEN '%2E' WHEN '..' THEN '%2E%2E' ELSE {escaped} END"


STREAM_LAND_CHUNKS = f"""
    WITH {EVENTS_CTE}, {CHUNK_CONTENTS_CTE}, filled_files AS (
        SELECT upload_id, filename, max(records) AS record_count, sum(records - filled)::BIGINT AS null_count,
            string_agg(concat(column_name, ':', inferred_type), ',' ORDER BY column_no) AS column_types
        FROM file_columns WHERE records > 0 GROUP BY ALL
    )
    SELECT {_escape_key_segment("dataset_name")} || '/upload_id=' || {_escape_key_segment("upload_id")} || '/chunk_' || chunk_id || '.parquet'
            AS object_key,
        dataset_name, upload_id, chunk_id, record_count AS row_count, null_count, column_types
    FROM valid JOIN filled_files USING (upload_id, filename)
    QUALIFY row_number() OVER (
        PARTITION BY object_key ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC
    ) = 1
"""

STREAM_EVENTS_TO_BRONZE = f"""
    WITH {EVENTS_CTE}, {CHUNK_CONTENTS_CTE}, raw AS (
        SELECT saved_at, upload_id, filename, record_no, {RAW_BY_HEADER}
        FROM file_records SEMI JOIN (SELECT * FROM valid WHERE dataset_name = 'taxi') USING (upload_id, filename)
        WHERE record_no > 0
    )
    SELECT {BRONZE_COLUMNS} FROM ({select_latest("raw", "saved_at, upload_id, filename, record_no")})
"""

STREAM_UPSERT_BRONZE = f"WITH {LATEST_CTE} {select_upserted('bronze_trips', 'latest')}"

STREAM_ZONE_TOTALS = f"""
    WITH {CLEANED_CTE}, per_trip AS (
        SELECT {KEY_COLUMNS}, last(total_amount ORDER BY {ARRIVAL_ORDER}) AS total, count(*) AS records FROM cleaned GROUP BY ALL
    )
    SELECT pickup_datetime::DATE AS pickup_day, pu_location_id, count(*) AS trip_count,
        {finite_sum("total")} AS total_sum, (sum(records) - count(*))::BIGINT AS superseded_rows
    FROM per_trip GROUP BY ALL
"""
