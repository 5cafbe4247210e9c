-- uses: sales
WITH daily AS (SELECT date, city, count(DISTINCT order_id) AS n FROM sales GROUP BY date, city),
judged AS (
    SELECT city, unnest((SELECT list(DISTINCT date) FROM daily WHERE date >= (SELECT min(date) + 35 FROM daily)))
           AS date
    FROM (SELECT DISTINCT city FROM daily)
),
compared AS (
    SELECT j.date, j.city,
           max(coalesce(n, 0)) FILTER (days_back = 0) AS orders_count,
           (median(coalesce(n, 0)) FILTER (days_back > 0))::BIGINT AS baseline
    FROM (SELECT *, unnest([0, 7, 14, 21, 28, 35]) AS days_back FROM judged) j
    LEFT JOIN daily ON daily.city = j.city AND daily.date = j.date - days_back
    GROUP BY j.date, j.city
)
SELECT *,
       CASE
           WHEN (orders_count - baseline) ** 2 <= 9 * (baseline + 1)
               OR 2 * abs(orders_count - baseline) <= baseline THEN 'normal'
           WHEN orders_count > baseline THEN 'spike'
           ELSE 'drop'
       END AS verdict
FROM compared
WHERE orders_count > 0 OR baseline > 0
