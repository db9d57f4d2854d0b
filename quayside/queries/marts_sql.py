"""DuckDB SQL equivalents of the silver and gold queries."""

from quayside.queries.common_sql import (
    AMOUNT_COLUMNS,
    HAS_NULL_KEY,
    LATEST_CTE,
    render_per_column,
    finite_sum,
    select_upserted,
)

_DURATION_SECONDS = "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6"

SILVER_TRIPS = f"""
    SELECT *, pickup_datetime::DATE AS pickup_day, {_DURATION_SECONDS} AS duration_seconds,
        trip_distance::DOUBLE * 3600 / duration_seconds AS speed_mph
    FROM bronze_trips
    WHERE NOT {HAS_NULL_KEY} AND dropoff_datetime > pickup_datetime
        AND isfinite(trip_distance) AND {render_per_column("isfinite(@)", AMOUNT_COLUMNS, " AND ")}
"""

DAILY_TRIP_SUMMARY = f"""
    WITH {LATEST_CTE}
    SELECT pickup_datetime::DATE AS pickup_day, count(*) AS trip_count, {finite_sum("fare_amount")} AS fare_sum,
        {finite_sum("tip_amount")} AS tip_sum, {finite_sum("total_amount")} AS total_sum
    FROM latest GROUP BY ALL
"""

GOLD_DAILY_REFRESH = f"""
    WITH {LATEST_CTE}, totals AS (
        SELECT pickup_datetime::DATE AS pickup_day, count(*) AS trip_count, {finite_sum("total_amount")} AS total_sum
        FROM ({select_upserted("bronze_trips", "latest")}) GROUP BY ALL
    )
    SELECT *,
        (SELECT count(*) FROM bronze_trips WHERE pickup_datetime::DATE IS NOT DISTINCT FROM pickup_day)
            AS previous_count,
        EXISTS (FROM latest WHERE pickup_datetime::DATE IS NOT DISTINCT FROM pickup_day) AS refreshed
    FROM totals
"""

GOLD_ZONE_HOURLY = f"""
    SELECT *, (sum(trip_count) OVER (
        PARTITION BY pu_location_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING
    ))::BIGINT AS trips_24h
    FROM (
        SELECT pu_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trip_count,
            sum(passenger_count)::BIGINT AS passenger_sum, {finite_sum("total_amount")} AS total_sum
        FROM bronze_trips WHERE pickup_datetime IS NOT NULL AND pu_location_id > 0 GROUP BY ALL
    )
"""

GOLD_TOP_ROUTES = f"""
    SELECT pu_location_id,
        (row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC, do_location_id))::INTEGER AS route_rank,
        do_location_id, count(*) AS trip_count,
        count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id) AS trip_share,
        median({_DURATION_SECONDS}) FILTER (dropoff_datetime > pickup_datetime) AS median_seconds
    FROM bronze_trips WHERE pu_location_id > 0 AND do_location_id > 0
    GROUP BY pu_location_id, do_location_id
    QUALIFY route_rank <= 5
"""

GOLD_REVENUE_ROLLUP = f"""
    SELECT (3 - grouping(week_start) - grouping(vendor_id) - grouping(payment_type))::INTEGER AS detail_level,
        week_start, vendor_id, payment_type, count(*) AS trip_count, {finite_sum("charged")} AS charged_sum,
        {finite_sum("refunded")} AS refunded_sum, {finite_sum("tip_amount")} AS tip_sum
    FROM (
        SELECT *, date_trunc('week', pickup_datetime)::DATE AS week_start,
            greatest(total_amount, 0) AS charged, greatest(-total_amount, 0) AS refunded
        FROM bronze_trips
    )
    GROUP BY ROLLUP (week_start, vendor_id, payment_type)
"""
