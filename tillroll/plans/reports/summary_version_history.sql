-- The report of every day with news, computed in full, and then its runs of equal rows.
-- uses: record_lines, flagged_customers, parsed_refunds
WITH filed AS (
    SELECT DISTINCT source_file,
           TRY_CAST(regexp_extract(source_file, '^orders_(\d{4}-\d\d-\d\d)\.json$', 1) AS DATE) AS file_day
    FROM order_records
), days AS (
    SELECT day, day = max(day) OVER () AS is_last
    FROM (SELECT file_day AS day FROM filed UNION SELECT refund_time::DATE FROM parsed_refunds)
    WHERE day IS NOT NULL
), kept AS (
    SELECT * FROM record_lines JOIN filed USING (source_file) JOIN days ON file_day <= day OR is_last
    WHERE payment_status = 'paid' AND price >= 0 AND order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, order_id ORDER BY order_time NULLS LAST, source_file, record_pos, item_pos) = 1
), refunded AS (
    SELECT day, order_id, sum(euros) AS refunds
    FROM parsed_refunds JOIN days ON refund_time::DATE <= day OR is_last
    GROUP BY ALL
), reports AS (
    SELECT day, order_date AS date, city, channel,
           {orders: count(DISTINCT order_id), buyers: count(DISTINCT customer_id), items: coalesce(sum(qty), 0),
            gross: round_even(sum(value), 2), refunded: round_even(coalesce(sum(refunds), 0), 2)} AS figures
    FROM kept JOIN flagged_customers USING (customer_id) LEFT JOIN refunded USING (day, order_id)
    WHERE channel IS NOT NULL AND order_date IS NOT NULL AND active AND city IS NOT NULL
    GROUP BY day, order_date, city, channel
), turns AS (
    SELECT * FROM (SELECT DISTINCT date, city, channel FROM reports) CROSS JOIN days
    LEFT JOIN reports USING (day, date, city, channel)
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY date, city, channel ORDER BY day)
)
SELECT date, city, channel, day AS valid_from, lead(day) OVER (PARTITION BY date, city, channel ORDER BY day) AS valid_to,
       figures.orders AS orders_count, figures.buyers AS unique_customers, figures.items::BIGINT AS items_sold,
       figures.gross::DOUBLE AS gross_revenue_eur, figures.refunded::DOUBLE AS refunds_eur,
       (figures.gross + figures.refunded)::DOUBLE AS net_revenue_eur
FROM turns
QUALIFY figures IS NOT NULL
