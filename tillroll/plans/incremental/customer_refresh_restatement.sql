-- uses: order_lines, flagged_exports, refund_totals
WITH summaries AS (
    SELECT export_no, order_date AS date, city, channel,
           count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(qty), 0) AS items,
           round_even(sum(value), 2) AS gross, round_even(coalesce(sum(refunds), 0), 2) AS refunded
    FROM order_lines
    JOIN flagged_exports USING (customer_id)
    LEFT JOIN refund_totals USING (order_id)
    WHERE line_no = 1 AND channel IS NOT NULL AND order_date IS NOT NULL AND active AND city IS NOT NULL
    GROUP BY ALL
)
SELECT date, city, channel,
       CASE
           WHEN a.export_no IS NULL THEN 'inserted'
           WHEN b.export_no IS NULL THEN 'deleted'
           ELSE 'updated'
       END AS change,
       a.orders_count AS old_orders, b.orders_count AS new_orders,
       (a.gross + a.refunded)::DOUBLE AS old_net_eur, (b.gross + b.refunded)::DOUBLE AS new_net_eur
FROM (FROM summaries WHERE export_no = 1) a
FULL JOIN (FROM summaries WHERE export_no = 2) b USING (date, city, channel)
WHERE (a.orders_count, a.buyers, a.items, a.gross, a.refunded)
    IS DISTINCT FROM (b.orders_count, b.buyers, b.items, b.gross, b.refunded)
