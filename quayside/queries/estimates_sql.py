"""DuckDB SQL for the exact reference values that the sketches and models approximate."""

from quayside.queries.common_sql import (
    CLEANED_CTE,
    KEY_COLUMNS,
    LATEST_CTE,
    RAW_COLUMNS,
)

_DURATION_SECONDS = "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6"
_IS_METERED = f"""
    rate_code_id > 0 AND trip_distance > 0 AND trip_distance <= 100 AND isfinite(fare_amount) AND fare_amount > 0
    AND {_DURATION_SECONDS} BETWEEN 60 AND 10800
"""
_UNPIVOTED_RAW = (
    f"raw_trips UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({RAW_COLUMNS}))"
)

EXACT_DISTINCT_TRIPS = f"""
    WITH {CLEANED_CTE}, per_day AS (
        SELECT landed_at::DATE AS landing_day, count(*) AS row_count, count(DISTINCT ({KEY_COLUMNS})) AS day_trips
        FROM cleaned GROUP BY ALL
    )
    SELECT *, (SELECT count(DISTINCT ({KEY_COLUMNS})) FROM cleaned WHERE landed_at::DATE <= landing_day) AS trips_so_far
    FROM per_day
"""

EXACT_COLUMN_CARDINALITY = f"""
    SELECT landed_at::DATE AS landing_day, column_name, count(raw_value) AS filled_count,
        count(DISTINCT raw_value) AS distinct_count
    FROM {_UNPIVOTED_RAW} GROUP BY ALL
"""

EXACT_VALUE_COUNTS = f"""
    SELECT column_name, raw_value, count(*) AS n FROM {_UNPIVOTED_RAW} WHERE raw_value IS NOT NULL GROUP BY ALL
"""

SORTED_TOTALS_PER_ZONE = """
    SELECT pu_location_id, list(total_amount ORDER BY total_amount) AS totals
    FROM bronze_trips WHERE isfinite(total_amount) GROUP BY ALL
"""

TRIPS_PER_TARIFF = f"""
    SELECT rate_code_id, list([1, trip_distance, {_DURATION_SECONDS} / 60]) AS predictors, list(fare_amount) AS fares
    FROM bronze_trips WHERE {_IS_METERED} GROUP BY ALL HAVING count(*) >= 30
"""

METERED_LANDED_TRIPS = f"""
    WITH {LATEST_CTE}
    SELECT upload_id, chunk_id, row_no, rate_code_id, trip_distance, fare_amount, {_DURATION_SECONDS} / 60 AS duration
    FROM latest WHERE {_IS_METERED}
"""

MEDIAN_DURATION_BASELINE = f"""
    SELECT median(seconds) FILTER (is_training) AS median_seconds, count(*) FILTER (is_training IS NOT TRUE) AS targets
    FROM (
        SELECT {_DURATION_SECONDS} AS seconds, seconds BETWEEN 60 AND 10800 AND pickup_datetime < '2025-09-29' AS is_training
        FROM bronze_trips WHERE pickup_datetime IS NOT NULL AND trip_distance > 0 AND trip_distance <= 100
    )
"""

MAJORITY_PAYMENT_BASELINE = """
    SELECT mode(payment_type) FILTER (is_training) AS majority,
        list(DISTINCT payment_type) FILTER (is_training) AS seen, count(*) FILTER (is_training IS NOT TRUE) AS targets
    FROM (SELECT payment_type, payment_type > 0 AND pickup_datetime < '2025-09-29' AS is_training FROM bronze_trips)
"""

PICKUPS_PER_ZONE_AND_HOUR = """
    SELECT pu_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS pickups
    FROM bronze_trips WHERE pickup_datetime IS NOT NULL AND pu_location_id > 0 GROUP BY ALL
"""

TRIPS_PER_ROUTE = """
    SELECT pu_location_id, do_location_id, count(*) AS trips
    FROM bronze_trips WHERE pu_location_id > 0 AND do_location_id > 0 GROUP BY ALL
"""

CHUNKS_PRICED_IN_CENTS = """
    SELECT upload_id, chunk_id, median(abs(try_cast(fare_amount AS DOUBLE))) > 300 AS in_cents
    FROM raw_trips GROUP BY ALL
"""
