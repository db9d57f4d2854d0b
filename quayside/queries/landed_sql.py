"""DuckDB SQL equivalents of the queries over raw trip records."""

from quayside.queries.common_sql import (
    AMOUNT_COLUMNS,
    ARRIVAL_ORDER,
    BRONZE_COLUMNS,
    CLEANED_CTE,
    HAS_NULL_KEY,
    KEY_COLUMNS,
    LATEST_CTE,
    RAW_COLUMNS,
    TRIP_COLUMNS,
    VALUE_COLUMNS,
    as_float,
    as_int,
    as_timestamp,
    render_per_column,
    key_join_condition,
)

_CELLS_CTE = f"""
    cells AS (
        SELECT *, column_name LIKE '%datetime' AS is_time, column_name = 'store_and_fwd_flag' AS is_flag,
            CASE WHEN column_name IN ('trip_distance', {render_per_column("'@'", AMOUNT_COLUMNS)}) THEN {as_float("raw_value")}::DOUBLE
                WHEN NOT is_time AND NOT is_flag THEN {as_int("raw_value")} END AS number,
            raw_value IS NOT NULL AND NOT is_flag AND if(is_time, {as_timestamp("raw_value")} IS NULL, number IS NULL)
                AS is_junk
        FROM (SELECT *, tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS row_dropped FROM raw_trips)
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({RAW_COLUMNS}))
    )
"""

_SHARED_TRIPS_CTE = f"""
    {CLEANED_CTE},
    holdings AS (
        SELECT *, count(*) OVER (PARTITION BY upload_id) AS trips
        FROM (SELECT DISTINCT upload_id, {KEY_COLUMNS} FROM cleaned WHERE NOT {HAS_NULL_KEY})
    ),
    pairs AS (
        SELECT a.upload_id AS upload_a, b.upload_id AS upload_b, count(*) AS shared_trips,
            a.trips AS trips_a, b.trips AS trips_b
        FROM holdings a JOIN holdings b USING ({KEY_COLUMNS}) GROUP BY ALL
    )
"""

CLEAN_TRIPS = f"WITH {CLEANED_CTE} SELECT upload_id, chunk_id, row_no, {BRONZE_COLUMNS} FROM cleaned"

DEDUP_TRIPS = f"WITH {LATEST_CTE} SELECT {BRONZE_COLUMNS}, upload_id, chunk_id, row_no FROM latest"

TRIP_QUARANTINE = f"""
    WITH {_CELLS_CTE}
    SELECT upload_id, chunk_id, row_no, column_name, raw_value,
        CASE WHEN is_time AND raw_value IS NULL THEN 'missing_time' WHEN is_junk THEN 'junk'
            WHEN column_name IN ('passenger_count', 'trip_distance') AND number < 0 THEN 'negative' END AS fault,
        row_dropped,
        is_junk AND (is_time OR column_name IN ('vendorid', 'pulocationid', 'dolocationid')) AS breaks_key
    FROM cells WHERE fault IS NOT NULL
"""

RAW_COLUMN_QUALITY = f"""
    WITH {_CELLS_CTE}
    SELECT upload_id, column_name, count(*) AS row_count, count(*) - count(raw_value) AS null_count,
        count(*) FILTER (is_junk OR is_flag AND upper(trim(raw_value, ' ')) NOT IN ('Y', 'N')) AS junk_count,
        count(*) FILTER (number < 0) AS negative_count,
        min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
    FROM cells GROUP BY ALL
"""

RANK_DUPLICATES = f"""
    WITH {CLEANED_CTE}
    SELECT upload_id, chunk_id, row_no, row_number() OVER newest_first AS row_num,
        count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS copies, first(upload_id) OVER newest_first AS kept_upload_id
    FROM cleaned
    WINDOW newest_first AS (PARTITION BY {KEY_COLUMNS} ORDER BY {render_per_column("@ DESC", ARRIVAL_ORDER)})
"""

DUPLICATE_CONFLICTS = f"""
    WITH {CLEANED_CTE}, grouped AS (
        SELECT {KEY_COLUMNS}, count(*) AS copies, count(DISTINCT upload_id) AS uploads, count(DISTINCT ({VALUE_COLUMNS})) AS versions,
            coalesce(list(total_amount) FILTER (isfinite(total_amount)), []) AS totals,
            last(total_amount ORDER BY {ARRIVAL_ORDER}) AS kept_total
        FROM cleaned GROUP BY ALL HAVING copies > 1
    )
    SELECT {KEY_COLUMNS}, copies, uploads, versions, list_has_any(totals, [-t FOR t IN totals IF t > 0]) AS has_reversal,
        kept_total, list_min(totals) AS min_total, list_max(totals) AS max_total
    FROM grouped
"""

TRIP_VERSION_HISTORY = f"""
    WITH {CLEANED_CTE}, openings AS (
        SELECT * FROM cleaned
        QUALIFY ({VALUE_COLUMNS}) IS DISTINCT FROM lag(({VALUE_COLUMNS})) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {ARRIVAL_ORDER})
    )
    SELECT {TRIP_COLUMNS}, row_number() OVER in_order AS version_no, upload_id, landed_at AS valid_from,
        lead(landed_at) OVER in_order AS valid_to
    FROM openings
    WINDOW in_order AS (PARTITION BY {KEY_COLUMNS} ORDER BY {ARRIVAL_ORDER})
"""

LOAD_RECONCILIATION = f"""
    WITH {LATEST_CTE},
    kept AS (
        SELECT upload_id, chunk_id, row_no, EXISTS (FROM bronze_trips b WHERE {key_join_condition("b", "l")}) AS is_stored
        FROM latest l
    ),
    fates AS (
        SELECT upload_id, is_stored, tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS is_filtered
        FROM raw_trips LEFT JOIN kept USING (upload_id, chunk_id, row_no)
    )
    SELECT upload_id, count(*) AS rows_read, count(*) FILTER (is_filtered) AS rows_filtered,
        count(*) FILTER (NOT is_filtered AND is_stored IS NULL) AS rows_duplicate,
        count(*) FILTER (is_stored) AS rows_updating, count(*) FILTER (NOT is_stored) AS rows_inserted,
        CASE WHEN upload_id IS NULL THEN rows_inserted + (SELECT count(*) FROM bronze_trips) END AS table_rows
    FROM fates GROUP BY ROLLUP (upload_id)
"""

BRONZE_MERGE_CHANGES = f"""
    WITH {LATEST_CTE}, compared AS (
        SELECT {render_per_column("l.@", TRIP_COLUMNS)}, count(b.ingestion_timestamp) AS stored_rows,
            concat_ws(',', {render_per_column("CASE WHEN bool_or(b.@ IS DISTINCT FROM l.@) THEN '@' END", VALUE_COLUMNS)}) AS changed
        FROM latest l LEFT JOIN bronze_trips b ON {key_join_condition("l", "b")}
        GROUP BY {render_per_column("l.@", TRIP_COLUMNS)}
    )
    SELECT {TRIP_COLUMNS},
        CASE WHEN stored_rows = 0 THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS change_type,
        stored_rows, CASE WHEN stored_rows > 0 THEN changed END AS changed_columns
    FROM compared
"""

LATE_ARRIVALS = f"""
    WITH {CLEANED_CTE}, arrivals AS (
        SELECT landed_at::DATE AS landing_day, pickup_datetime::DATE AS pickup_day, count(*) AS row_count,
            count(DISTINCT upload_id) AS upload_count
        FROM cleaned WHERE pickup_datetime IS NOT NULL GROUP BY ALL
    )
    SELECT landing_day, pickup_day, (landing_day - pickup_day)::INTEGER AS days_late, row_count, upload_count,
        (SELECT count(*) FROM bronze_trips WHERE pickup_datetime::DATE = pickup_day) AS stored_rows,
        sum(row_count) OVER (PARTITION BY pickup_day ORDER BY landing_day)
            / sum(row_count) OVER (PARTITION BY pickup_day) AS arrived_share
    FROM arrivals
"""

UPLOAD_FARE_SHIFT = f"""
    WITH {CLEANED_CTE},
    fares AS (SELECT upload_id, fare_amount AS fare FROM cleaned WHERE isfinite(fare_amount)),
    uploads AS (
        SELECT upload_id, count(*) AS fare_count, list(fare ORDER BY fare)[(count(*) + 1) // 2] AS median_fare
        FROM fares GROUP BY upload_id
    ),
    stored_fares AS (SELECT fare_amount, count(*) AS n FROM bronze_trips WHERE isfinite(fare_amount) GROUP BY ALL),
    pooled AS (
        SELECT upload_id, fare, 1 AS own, 0 AS other FROM fares
        UNION ALL
        SELECT unnest((SELECT list(upload_id) FROM uploads)), fare_amount, 0, n FROM stored_fares
    ),
    gaps AS (
        SELECT upload_id,
            abs(sum(own) OVER up_to / sum(own) OVER whole - sum(other) OVER up_to / nullif(sum(other) OVER whole, 0))
                AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY upload_id), up_to AS (PARTITION BY upload_id ORDER BY fare)
    )
    SELECT upload_id, fare_count, median_fare, max(gap) AS fare_shift
    FROM uploads JOIN gaps USING (upload_id) GROUP BY ALL
"""

UPLOAD_OVERLAP = f"""
    WITH {_SHARED_TRIPS_CTE}
    SELECT *, shared_trips / least(trips_a, trips_b) AS containment FROM pairs WHERE upload_a < upload_b
"""

UPLOAD_OVERLAP_GROUPS = f"""
    WITH RECURSIVE {_SHARED_TRIPS_CTE},
    reach(upload_id, other) AS (
        SELECT DISTINCT upload_id, upload_id FROM raw_trips
        UNION
        SELECT upload_id, upload_b FROM reach JOIN pairs ON upload_a = other
    )
    SELECT upload_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_uploads,
        (sum(n) OVER (PARTITION BY group_id))::BIGINT AS group_rows
    FROM (SELECT upload_id, min(other) AS group_id FROM reach GROUP BY ALL)
    JOIN (SELECT upload_id, count(*) AS n FROM raw_trips GROUP BY ALL) USING (upload_id)
"""
