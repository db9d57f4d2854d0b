"""DuckDB SQL for the queries that read raw files.

SQL cannot open the files inside a snapshot, so these statements read from a ``raw_records`` relation. It holds the
records of all readable files as text, plus ``data_source``, ``row_no``, ``modified_at`` and ``absent_columns``.
"""

from quayside.queries.common_sql import (
    BRONZE_COLUMNS,
    RAW_COLUMNS,
    render_per_column,
    select_latest,
    select_upserted,
)

_TRIPS_SUBQUERY = "(SELECT * FROM raw_records WHERE starts_with(data_source, 'taxi/'))"
_LATEST_CTE = (
    f"latest AS ({select_latest(_TRIPS_SUBQUERY, 'modified_at, data_source, row_no')})"
)

RAW_SCAN_DRIFT = f"""
    SELECT data_source, row_no, regexp_extract_all(data_source, '^[^/]*/upload_id=([^/]*)', 1)[1] AS upload_id, {RAW_COLUMNS}
    FROM {_TRIPS_SUBQUERY}
"""

RAW_UNION_EVOLVED = f"""
    SELECT data_source, row_no, split_part(data_source, '/', 1) AS dataset_name, absent_columns, {RAW_COLUMNS}, airport_fee
    FROM raw_records WHERE dataset_name IN ('taxi', 'taxi_v2')
"""

# Assumes each day's data is smaller than the target file size.
RAW_ZONE_COMPACTION = f"""
    SELECT modified_at::DATE AS landing_day, count(DISTINCT data_source) AS source_files, count(*) AS row_count,
        {render_per_column("count(*) - count(@)", RAW_COLUMNS, " + ")} AS null_count, 1::BIGINT AS file_count
    FROM {_TRIPS_SUBQUERY} GROUP BY ALL
"""

RAW_TO_BRONZE = f"WITH {_LATEST_CTE} {select_upserted('bronze_trips', 'latest')}"

STREAM_RAW_FILES_TO_BRONZE = (
    f"WITH {_LATEST_CTE} SELECT {BRONZE_COLUMNS}, data_source FROM latest"
)
