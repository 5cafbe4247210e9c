-- Each order's first line, once per active customer row with a city.
-- uses: order_lines, flagged_customers, refund_totals
SELECT order_id, customer_id, order_date AS date, city, channel, source_file,
       coalesce(qty, 0) AS qty, value AS gross, coalesce(refunds, 0) AS refunds
FROM order_lines
JOIN flagged_customers USING (customer_id)
LEFT JOIN refund_totals USING (order_id)
WHERE line_no = 1 AND channel IS NOT NULL AND order_date IS NOT NULL AND active AND city IS NOT NULL
