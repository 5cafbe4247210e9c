-- uses: timed_records
WITH lags AS (
    SELECT order_date,
           TRY_CAST(regexp_extract(source_file, '^orders_(\d{4}-\d\d-\d\d)\.json$', 1) AS DATE) - order_date AS lag_days
    FROM timed_records
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY order_date ORDER BY lag_days)
           >= 99 * count(*) OVER (PARTITION BY order_date) AS covers
    FROM lags
    WHERE lag_days IS NOT NULL
)
SELECT order_date, count(*) AS records,
       count(*) FILTER (lag_days < 0) AS early,
       count(*) FILTER (lag_days = 0) AS same_day,
       count(*) FILTER (lag_days = 1) AS next_day,
       count(*) FILTER (lag_days BETWEEN 2 AND 7) AS within_week,
       count(*) FILTER (lag_days > 7) AS later,
       max(lag_days)::INT AS max_lag_days,
       (min(lag_days) FILTER (covers))::INT AS p99_lag_days
FROM ranked
GROUP BY order_date
