-- uses: order_lines, flagged_customers
WITH listings AS (
    SELECT customer_id, count(*) AS listed_rows, count(*) FILTER (active) AS active_rows, count(DISTINCT city) AS cities
    FROM flagged_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING count(*) > 1
),
purchases AS (
    SELECT customer_id, count(*) AS orders_count, sum(value) AS gross
    FROM order_lines
    WHERE line_no = 1 AND channel IS NOT NULL AND created_at IS NOT NULL
    GROUP BY customer_id
)
SELECT listings.*, coalesce(orders_count, 0) AS orders_count,
       round_even(coalesce(gross, 0) * greatest(active_rows - 1, 0), 2)::DOUBLE AS excess_gross_eur
FROM listings
LEFT JOIN purchases USING (customer_id)
