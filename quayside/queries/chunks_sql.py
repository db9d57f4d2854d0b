"""DuckDB reference SQL for the chunk store queries."""

from quayside.queries.common_sql import CHUNK_CONTENTS_CTE, EVENTS_CTE, strip_whitespace

_ROWS_IN_FILE = r"greatest(len(regexp_extract_all(csv_text, '[^\n]*\n|[^\n]+')) - 1, 0)"

CHUNK_FETCH = f"""
    WITH {EVENTS_CTE}, {CHUNK_CONTENTS_CTE}
    SELECT * FROM file_fields SEMI JOIN valid USING (upload_id, filename) WHERE record_no > 0
"""

CSV_INFER_SCHEMA = f"""
    WITH {CHUNK_CONTENTS_CTE}
    SELECT upload_id, filename, column_no, column_name, inferred_type FROM file_columns
"""

CHUNK_MISSING = f"""
    WITH {EVENTS_CTE},
    folders AS (SELECT upload_id, list(filename ORDER BY filename) AS files FROM chunk_files GROUP BY ALL)
    SELECT DISTINCT upload_id, filename AS requested_file, files IS NOT NULL AS directory_exists,
        coalesce(files, []) AS available_files
    FROM valid ANTI JOIN chunk_files USING (upload_id, filename) LEFT JOIN folders USING (upload_id)
"""

CHUNK_ORPHANS = rf"""
    WITH {EVENTS_CTE}, orphans AS (
        SELECT *, regexp_extract(filename, '(?s)^(.+)_(\d{{1,18}})_\d{{1,18}}\.csv$', ['dataset', 'chunk']) AS parts
        FROM chunk_files ANTI JOIN valid USING (upload_id, filename)
    )
    SELECT upload_id, filename, nullif(parts.dataset, '') AS dataset_name, try_cast(parts.chunk AS BIGINT) AS chunk_id,
        {_ROWS_IN_FILE} AS row_count, strlen(csv_text) / 1048576 AS chunk_size_mb
    FROM orphans
"""

CHUNK_RETENTION = """
    SELECT upload_id, filename, saved_at,
        (epoch_us(TIMESTAMP '2025-10-20') - epoch_us(saved_at)) // 3600000000 AS age_hours,
        strlen(csv_text) AS size_bytes,
        max(saved_at) OVER (PARTITION BY upload_id) < TIMESTAMP '2025-10-19' AS folder_expired
    FROM chunk_files
    QUALIFY saved_at < TIMESTAMP '2025-10-19'
"""

CHUNK_INTEGRITY = f"""
    WITH {EVENTS_CTE}
    SELECT upload_id, chunk_id, row_count AS claimed_rows, {_ROWS_IN_FILE} AS actual_rows,
        chunk_size_mb AS claimed_mb, strlen(csv_text) / 1048576 AS actual_mb,
        csv_text != '' AND string_split({strip_whitespace("split_part(csv_text, chr(10), 1)")}, ',') = headers AS headers_match,
        headers_match AND claimed_rows = actual_rows AND abs(claimed_mb - actual_mb) * 1048576 < 0.5 AS intact
    FROM current JOIN chunk_files USING (upload_id, filename)
"""

CHUNK_SEQUENCE_GAPS = f"""
    WITH {EVENTS_CTE},
    marks AS (
        SELECT upload_id, greatest(chunk_id, 0)::HUGEINT AS n FROM valid
        UNION
        SELECT upload_id, greatest(max(chunk_id), max(total_chunks), 0)::HUGEINT + 1
        FROM valid LEFT JOIN upload_ledger USING (upload_id) GROUP BY upload_id
    ),
    steps AS (SELECT *, lag(n, 1, 0) OVER (PARTITION BY upload_id ORDER BY n) AS previous FROM marks)
    SELECT upload_id, (previous + 1)::BIGINT AS first_missing, (n - 1)::BIGINT AS last_missing,
        (n - previous - 1)::BIGINT AS missing_count
    FROM steps WHERE n - previous > 1
"""

TOPIC_PARTITION_AUDIT = f"""
    WITH {EVENTS_CTE}
    SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
        count(*) AS message_count,
        (SELECT count(*) FROM chunk_events e WHERE e.topic_partition = m.topic_partition) - count(*)
            AS redelivery_count,
        count(coalesce(missing, mistyped)) AS invalid_count,
        count(*) FILTER (coalesce(missing, mistyped) IS NULL AND msg_key IS DISTINCT FROM upload_id) AS miskeyed_count
    FROM messages m GROUP BY topic_partition
"""

CHUNK_LANDING_AUDIT = f"""
    WITH {EVENTS_CTE}
    SELECT upload_id, chunk_id, row_count AS announced_rows, coalesce(n, 0) AS landed_rows,
        CASE WHEN row_count IS NULL THEN 'unannounced' WHEN n IS NULL THEN 'not_landed'
            WHEN n < row_count THEN 'short' WHEN n > row_count THEN 'excess' ELSE 'ok' END AS outcome
    FROM (SELECT * FROM current WHERE dataset_name = 'taxi')
    FULL JOIN (SELECT upload_id, chunk_id, count(*) AS n FROM raw_trips GROUP BY ALL) USING (upload_id, chunk_id)
"""

LANDING_LATENCY = f"""
    WITH {EVENTS_CTE},
    waits AS (
        SELECT announced_at::DATE AS announced_day, (epoch_us(landed_at) - epoch_us(announced_at)) / 1e6 AS wait
        FROM (SELECT upload_id, chunk_id, min(published_at) AS announced_at FROM valid GROUP BY ALL)
        LEFT JOIN (SELECT upload_id, chunk_id, min(landed_at) AS landed_at FROM raw_trips GROUP BY ALL)
            USING (upload_id, chunk_id)
    ),
    per_day AS (
        SELECT announced_day, count(*) AS chunk_count, count(wait) AS n, list(wait ORDER BY wait NULLS LAST) AS sorted
        FROM waits GROUP BY ALL
    )
    SELECT announced_day, chunk_count, n AS landed_count, sorted[ceil(50 * n / 100)::BIGINT] AS p50_seconds,
        sorted[ceil(95 * n / 100)::BIGINT] AS p95_seconds, sorted[n] AS max_seconds
    FROM per_day
"""

# The IDs of new ledger rows are arbitrary, so they are null here.
LEDGER_WITHOUT_NEW_IDS = f"""
    WITH {EVENTS_CTE},
    entries AS (
        SELECT * FROM upload_ledger SEMI JOIN valid USING (upload_id)
        UNION ALL
        SELECT NULL, upload_id, min(dataset_name), 'processing', max(chunk_id), min(published_at), min(published_at)
        FROM valid ANTI JOIN upload_ledger USING (upload_id) GROUP BY upload_id
    )
    SELECT * FROM upload_ledger ANTI JOIN valid USING (upload_id)
    UNION ALL
    SELECT * REPLACE (
        CASE WHEN status = 'completed' OR total_chunks <= (
            SELECT count(DISTINCT chunk_id) FROM raw_trips r
            WHERE r.upload_id = e.upload_id AND chunk_id BETWEEN 1 AND e.total_chunks
        ) THEN 'completed' ELSE 'processing' END AS status,
        greatest(updated_at, (SELECT max(landed_at) FROM raw_trips r WHERE r.upload_id = e.upload_id)) AS updated_at
    )
    FROM entries e
"""
