-- The order table with its money as decimals, and the file of each kept line.
-- uses: order_lines, flagged_customers
SELECT order_id, customer_id, city, channel, order_date,
       coalesce(qty, 0) AS items_sold, round_even(value, 2) AS gross_revenue_eur, source_file
FROM order_lines
JOIN flagged_customers USING (customer_id)
WHERE line_no = 1 AND channel IS NOT NULL AND created_at IS NOT NULL AND active
