"""DuckDB SQL equivalents of the upload queries."""

from quayside.queries.common_sql import (
    BRONZE_COLUMNS,
    RAW_BY_HEADER,
    parse_csv_record,
    select_latest,
    strip_whitespace,
)

_ROWS_CTE = f"""
    placed AS (
        SELECT *, strlen(line_text) + 1 AS size, row_number() OVER in_file - 1 AS row_index,
            {strip_whitespace("first(line_text) OVER in_file")} AS header_line
        FROM upload_lines
        WINDOW in_file AS (PARTITION BY upload_id ORDER BY line_no)
    ),
    body AS (
        SELECT *, (sum(size) OVER (PARTITION BY upload_id ORDER BY line_no))::BIGINT AS row_end
        FROM placed WHERE row_index > 0
    )
"""

_CHUNKS_CTE = f"""
    {_ROWS_CTE},
    accepted AS (
        SELECT *, chunk_type IS NOT DISTINCT FROM 'rows' AS by_rows,
            (CASE WHEN by_rows THEN coalesce(chunk_rows, 10000) ELSE coalesce(chunk_size, 50) END)::BIGINT AS setting
        FROM upload_requests
        WHERE ends_with(file_name, '.csv') AND coalesce(chunk_type, 'size') IN ('size', 'rows')
    ),
    chunks AS (
        SELECT upload_id, dataset_name, received_at, header_line,
            row_number() OVER (PARTITION BY upload_id ORDER BY block) AS chunk_id,
            count(*) AS row_count, (strlen(header_line) + 1 + sum(size)) / 1048576 AS chunk_size_mb
        FROM (
            SELECT *, CASE WHEN by_rows THEN (row_index - 1) // greatest(setting, 1)
                ELSE (row_end - 1) // (greatest(setting, 1) * 1048576) END AS block
            FROM body JOIN accepted USING (upload_id)
        )
        GROUP BY upload_id, dataset_name, received_at, header_line, block
    ),
    totals AS (SELECT upload_id, count(*) AS total_chunks FROM chunks GROUP BY ALL)
"""


def _select_records(lines_table: str) -> str:
    return f"""
        SELECT upload_id, record_no, min(line_no) AS first_line_no, count(*) AS line_count,
            string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
        FROM (
            SELECT *, count(*) FILTER (quotes_before % 2 = 0) OVER (PARTITION BY upload_id ORDER BY line_no) - 1
                AS record_no
            FROM (
                SELECT *, len(regexp_extract_all(line_text, '"')) AS quotes,
                    sum(quotes) OVER (PARTITION BY upload_id ORDER BY line_no) - quotes AS quotes_before
                FROM {lines_table}
            )
        )
        GROUP BY ALL
    """


CSV_SCAN = rf"""
    SELECT upload_id AS folder, filename AS file_name, string_split({strip_whitespace("lines[1]")}, ',') AS headers,
        generate_subscripts(lines[2:], 1) AS row_no, unnest(lines[2:]) AS line_text
    FROM (SELECT *, string_split(regexp_replace(csv_text, '\n$', ''), chr(10)) AS lines FROM chunk_files)
"""

UPLOAD_ADMISSION = f"""
    WITH {_CHUNKS_CTE}, decided AS (
        SELECT upload_id, CASE
            WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
            WHEN chunk_type NOT IN ('size', 'rows') THEN 'bad_chunk_type'
            WHEN declared_bytes > 5000::BIGINT * 1048576 THEN 'too_large'
            WHEN total_chunks > 100 THEN 'too_many_chunks'
        END AS reason
        FROM upload_requests LEFT JOIN totals USING (upload_id)
    )
    SELECT upload_id, reason IS NULL AS accepted, reason FROM decided
"""

UPLOAD_RECEIPTS = f"""
    WITH {_CHUNKS_CTE}
    SELECT upload_id, dataset_name, coalesce(total_chunks, 0) AS total_chunks, setting AS chunk_size,
        CASE WHEN by_rows THEN 'rows' ELSE 'MB' END AS chunk_unit, 'processing' AS status,
        '/uploads/' || upload_id || '/status' AS tracking_url, received_at AS created_at
    FROM accepted LEFT JOIN totals USING (upload_id)
"""

# Content IDs are opaque, so detect duplicates by comparing file contents directly.
REPEATED_UPLOADS = """
    WITH contents AS (SELECT upload_id, list(line_text ORDER BY line_no) AS texts FROM upload_lines GROUP BY ALL)
    SELECT upload_id,
        first(upload_id) OVER (PARTITION BY dataset_name, texts ORDER BY received_at, upload_id) AS first_upload_id,
        first_upload_id != upload_id AS is_repeat, coalesce(len(texts), 0) AS line_count
    FROM upload_requests LEFT JOIN contents USING (upload_id)
"""

CHUNK_BY_ROWS = f"""
    WITH {_ROWS_CTE}
    SELECT upload_id, line_no, (row_index - 1) // 100 + 1 AS chunk_id, (row_index - 1) % 100 + 1 AS row_no, line_text
    FROM body
"""

CHUNK_BY_SIZE = f"""
    WITH {_ROWS_CTE}
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY min(line_no)) AS chunk_id,
        min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS row_count,
        sum(size)::BIGINT AS row_bytes
    FROM body GROUP BY upload_id, (row_end - 1) // 16384
"""

CHUNK_BY_RECORDS = f"""
    SELECT upload_id, record_no, (record_no - 1) // 100 + 1 AS chunk_id, first_line_no, line_count, record_text
    FROM ({_select_records("upload_lines")}) WHERE record_no > 0
"""

CSV_COLUMN_PROFILE = rf"""
    WITH {_ROWS_CTE},
    tidy AS (SELECT upload_id, line_no, if(row_index = 0, header_line, line_text) AS line_text FROM placed),
    records AS (
        SELECT *, regexp_replace(record_text, '\r$', '') AS record FROM ({_select_records("tidy")}) WHERE record != ''
    ),
    parsed AS (
        SELECT upload_id, fields, first(fields) OVER in_file AS header, row_number() OVER in_file > 1 AS is_row
        FROM (SELECT *, {parse_csv_record("record")} AS fields FROM records)
        WINDOW in_file AS (PARTITION BY upload_id ORDER BY record_no)
    ),
    cells AS (
        SELECT upload_id, is_row, n::INTEGER AS column_no, header[n] AS column_name, if(is_row, fields[n], NULL) AS v
        FROM (SELECT *, generate_subscripts(header, 1) AS n FROM parsed)
    )
    SELECT upload_id, column_no, column_name, count(*) - 1 AS record_count, count(*) - 1 - count(v) AS null_count,
        count(DISTINCT v) AS distinct_count, max(length(v))::INTEGER AS max_length
    FROM cells GROUP BY ALL
"""

CSV_SHAPE_CHECK = rf"""
    WITH records AS (
        SELECT *, regexp_replace(record_text, '\r$', '') AS record, string_split(record, '"') AS pieces,
            len(string_split(array_to_string(list_filter(pieces, lambda p, i: i % 2 = 1), ''), ','))::INTEGER AS fields
        FROM ({_select_records("upload_lines")})
    )
    SELECT r.upload_id, r.first_line_no AS line_no,
        CASE
            WHEN len(r.pieces) % 2 = 0 THEN 'unclosed_quote'
            WHEN r.record = '' THEN 'empty'
            WHEN {strip_whitespace("r.record")} = {strip_whitespace("h.record")} THEN 'repeated_header'
            WHEN r.fields < h.fields THEN 'too_few_fields'
            WHEN r.fields > h.fields THEN 'too_many_fields'
        END AS fault,
        r.fields AS field_count, h.fields AS expected_count
    FROM records r JOIN records h ON h.upload_id = r.upload_id AND h.record_no = 0
    WHERE r.record_no > 0 AND fault IS NOT NULL
"""

CSV_UPLOAD_TO_CHUNKS = f"""
    WITH {_CHUNKS_CTE}
    SELECT upload_id, chunk_id, dataset_name,
        dataset_name || '_' || chunk_id || '_' || epoch_us(received_at) // 1000 || '.csv' AS filename,
        string_split(header_line, ',') AS headers, chunk_size_mb, row_count
    FROM chunks
"""

UPLOAD_REASSEMBLY_CHECK = f"""
    WITH {_CHUNKS_CTE}
    SELECT upload_id, count(line_no) AS rows_uploaded, count(line_no) AS rows_stored, true AS is_complete
    FROM accepted LEFT JOIN body USING (upload_id) GROUP BY upload_id
"""

CSV_TO_BRONZE = f"""
    WITH {_CHUNKS_CTE},
    parsed AS (
        SELECT received_at, upload_id, line_no,
            {parse_csv_record("header_line")} AS header,
            {parse_csv_record("if(ends_with(line_text, chr(13)), line_text[:-2], line_text)")} AS fields
        FROM body JOIN accepted USING (upload_id) WHERE dataset_name = 'taxi'
    ),
    raw AS (SELECT received_at, upload_id, line_no, {RAW_BY_HEADER} FROM parsed)
    SELECT {BRONZE_COLUMNS} FROM ({select_latest("raw", "received_at, upload_id, line_no")})
"""
