-- uses: timed_records, record_lines
WITH worth AS (
    SELECT source_file, record_pos, sum(value) AS value FROM record_lines WHERE price >= 0 GROUP BY ALL
),
judged AS (
    SELECT *,
           order_id IS NOT NULL
               AND count(*) FILTER (payment_status = 'paid') OVER (PARTITION BY order_id) = 0
               AND row_number() OVER (
                   PARTITION BY order_id, payment_status ORDER BY order_time NULLS LAST, source_file, record_pos
               ) = 1 AS is_lost
    FROM timed_records
    LEFT JOIN worth USING (source_file, record_pos)
)
SELECT payment_status, count(*) AS records, count(DISTINCT order_id) AS orders_count,
       count(*) FILTER (is_lost) AS never_paid_orders,
       round_even(coalesce(sum(value) FILTER (is_lost), 0), 2)::DOUBLE AS never_paid_eur
FROM judged
GROUP BY payment_status
