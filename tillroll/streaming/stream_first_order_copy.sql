-- uses: whole_orders, record_lines
SELECT order_id, customer_id, channel, created_at, source_file, record_pos, items_sold,
       round_even(gross, 2)::DOUBLE AS gross_revenue_eur, copies
FROM whole_orders
JOIN (
    SELECT order_id, count(DISTINCT (source_file, record_pos)) AS copies
    FROM record_lines
    WHERE payment_status = 'paid' AND price >= 0
    GROUP BY order_id
) USING (order_id)
