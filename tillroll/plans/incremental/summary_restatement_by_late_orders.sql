-- uses: record_lines, flagged_customers, refund_totals
WITH kept AS (
    SELECT * FROM record_lines, (VALUES (false), (true)) sides(is_new)
    WHERE payment_status = 'paid' AND price >= 0 AND order_id IS NOT NULL AND (is_new OR source_file < 'orders_2025-06')
    QUALIFY row_number() OVER (
        PARTITION BY is_new, order_id ORDER BY order_time NULLS LAST, source_file, record_pos, item_pos) = 1
), summaries AS (
    SELECT is_new, order_date AS date, city, channel,
           count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(qty), 0) AS items,
           round_even(sum(value), 2) AS gross, round_even(coalesce(sum(refunds), 0), 2) AS refunded
    FROM kept JOIN flagged_customers USING (customer_id) LEFT JOIN refund_totals USING (order_id)
    WHERE channel IS NOT NULL AND order_date IS NOT NULL AND active AND city IS NOT NULL
    GROUP BY ALL
)
SELECT date, city, channel,
       CASE WHEN a.is_new IS NULL THEN 'inserted' WHEN b.is_new IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       a.orders_count AS old_orders, b.orders_count AS new_orders, a.buyers AS old_customers, b.buyers AS new_customers,
       (a.gross + a.refunded)::DOUBLE AS old_net_eur, (b.gross + b.refunded)::DOUBLE AS new_net_eur
FROM (FROM summaries WHERE NOT is_new) a
FULL JOIN (FROM summaries WHERE is_new) b USING (date, city, channel)
WHERE (a.orders_count, a.buyers, a.items, a.gross, a.refunded)
    IS DISTINCT FROM (b.orders_count, b.buyers, b.items, b.gross, b.refunded)
