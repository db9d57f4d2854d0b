"""DuckDB reference SQL for the bronze table queries."""

from quayside.queries.common_sql import (
    AMOUNT_COLUMNS,
    BRONZE_COLUMNS,
    HAS_NULL_KEY,
    KEY_COLUMNS,
    LATEST_CTE,
    VALUE_COLUMNS,
    render_per_column,
    finite_sum,
    select_latest,
    key_join_condition,
    select_upserted,
)

BRONZE_FIRST_LOAD = f"""
    WITH {LATEST_CTE}
    SELECT {BRONZE_COLUMNS}, pickup_datetime::DATE AS pickup_day,
        'taxi/upload_id=' || upload_id || '/chunk_' || chunk_id || '.parquet' AS data_source
    FROM latest
"""

BRONZE_HOURLY_RERUN = f"""
    WITH {LATEST_CTE},
    early AS (SELECT * FROM raw_trips WHERE landed_at < TIMESTAMP '2025-10-13'),
    first_load AS ({select_latest("early", load_time="TIMESTAMP '2025-10-13'")}),
    after_first AS ({select_upserted("bronze_trips", "first_load", "=")})
    {select_upserted("after_first", "latest", "=")}
"""

BRONZE_NULL_KEY_REPAIR = f"""
    SELECT * FROM bronze_trips
    QUALIFY NOT {HAS_NULL_KEY} OR row_number() OVER (
        PARTITION BY {KEY_COLUMNS} ORDER BY ingestion_timestamp DESC, {render_per_column("@ DESC NULLS LAST", VALUE_COLUMNS)}
    ) = 1
"""

BRONZE_BACKFILL_DAYS = f"""
    WITH {LATEST_CTE}
    SELECT * FROM bronze_trips WHERE (pickup_datetime::DATE BETWEEN '2025-10-04' AND '2025-10-12') IS NOT TRUE
    UNION ALL
    SELECT {BRONZE_COLUMNS} FROM latest WHERE pickup_datetime::DATE BETWEEN '2025-10-04' AND '2025-10-12'
"""

BRONZE_ROLLBACK = f"""
    WITH {LATEST_CTE},
    withdrawn AS (SELECT upload_id FROM raw_trips GROUP BY upload_id ORDER BY count(*) DESC, upload_id LIMIT 1),
    remaining AS (SELECT * FROM raw_trips ANTI JOIN withdrawn USING (upload_id)),
    fallback AS ({select_latest("remaining")})
    SELECT {render_per_column("l.@", KEY_COLUMNS)},
        CASE WHEN f.upload_id IS NOT NULL THEN 'restore_raw'
            WHEN EXISTS (FROM bronze_trips b WHERE {key_join_condition("b", "l")}) THEN 'restore_stored'
            ELSE 'delete' END AS remedy,
        f.upload_id, f.chunk_id, f.row_no
    FROM latest l LEFT JOIN fallback f ON {key_join_condition("l", "f")}
    WHERE l.upload_id IN (FROM withdrawn)
"""

# Totals that compaction must preserve. File counts are excluded because they depend on the storage.
ROWS_PER_DAY = f"""
    SELECT pickup_datetime::DATE AS pickup_day, count(*) AS row_count, {finite_sum("total_amount")} AS total_sum
    FROM bronze_trips GROUP BY ALL
"""

BRONZE_TABLE_AUDIT = f"""
    SELECT pickup_datetime::DATE AS pickup_day, count(*) AS row_count, count(DISTINCT ({KEY_COLUMNS})) AS distinct_keys,
        count(*) FILTER ({HAS_NULL_KEY}) AS null_key_rows,
        count(*) FILTER (-1 IN (vendor_id, rate_code_id, pu_location_id, do_location_id, payment_type))
            AS default_code_rows,
        count(*) FILTER (
            {render_per_column("isfinite(@)", AMOUNT_COLUMNS, " AND ")}
            AND abs({render_per_column("@::DOUBLE", AMOUNT_COLUMNS, " + ")} - 2 * total_amount::DOUBLE) > 0.005
        ) AS unbalanced_rows,
        max(ingestion_timestamp) AS last_loaded_at
    FROM bronze_trips GROUP BY ALL
"""

NEAR_DUPLICATE_TRIPS = f"""
    WITH RECURSIVE
    nodes AS (
        SELECT *, row_number() OVER (ORDER BY {KEY_COLUMNS}) AS id
        FROM (SELECT DISTINCT {KEY_COLUMNS} FROM bronze_trips WHERE NOT {HAS_NULL_KEY})
    ),
    links AS (
        SELECT a.id AS a, b.id AS b FROM nodes a JOIN nodes b USING (pu_location_id, do_location_id, vendor_id)
        WHERE a.id != b.id
            AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 5000000
            AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 5000000
    ),
    reach(id, other) AS (SELECT a, b FROM links UNION SELECT id, b FROM reach JOIN links ON a = other),
    clusters AS (SELECT id, min(other) AS first_id, count(*) AS cluster_size FROM reach GROUP BY id)
    SELECT {render_per_column("n.@", KEY_COLUMNS)}, f.pickup_datetime AS first_pickup, f.dropoff_datetime AS first_dropoff, cluster_size
    FROM clusters JOIN nodes n USING (id) JOIN nodes f ON f.id = first_id
"""
