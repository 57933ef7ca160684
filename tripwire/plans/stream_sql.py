"""DuckDB SQL that states what the reading-arrival jobs return, for checking them."""

# Per machine: deliveries, deliveries with a read time, largest arrival lag in
# hours, and deliveries arriving more than 1 hour, 6 hours, 1, 7 and 14 days
# after their read time (thresholds in microseconds).
ARRIVAL_LAG_BY_MACHINE_SQL = """
WITH lagged AS (
  SELECT machine_id, epoch_us(received_at) - epoch_us(read_at) AS lag FROM readings
)
SELECT machine_id,
       count(*) AS n_deliveries,
       count(lag) AS n_timed,
       max(lag) / 3600000000.0 AS max_lag_hours,
       count_if(lag > 3600000000) AS late_1h,
       count_if(lag > 21600000000) AS late_6h,
       count_if(lag > 86400000000) AS late_1d,
       count_if(lag > 604800000000) AS late_7d,
       count_if(lag > 1209600000000) AS late_14d
FROM lagged
GROUP BY machine_id
"""

LATE_ARRIVALS_SQL = """
WITH days AS (
    SELECT CAST(received_at AS DATE) AS day, max(read_at) AS latest FROM readings GROUP BY ALL
), limits AS (
    SELECT day, max(latest) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM days
)
SELECT machine_id, count(*) AS n_deliveries, count(*) FILTER (read_at <= high - INTERVAL 168 HOUR) AS n_dropped
FROM readings JOIN limits ON day = CAST(received_at AS DATE)
GROUP BY machine_id
"""
