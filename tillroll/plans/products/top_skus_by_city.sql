-- uses: order_lines, flagged_customers
WITH totals AS (
    SELECT date_trunc('month', order_date)::DATE AS month, city, sku, count(DISTINCT order_id) AS orders_count,
           coalesce(sum(qty), 0)::BIGINT AS items_sold, round_even(sum(value), 2) AS gross
    FROM order_lines
    JOIN (
        SELECT DISTINCT customer_id, city FROM flagged_customers WHERE active AND city IS NOT NULL
    ) USING (customer_id)
    WHERE order_date IS NOT NULL AND sku IS NOT NULL
    GROUP BY ALL
)
SELECT month, city, (row_number() OVER (PARTITION BY month, city ORDER BY gross DESC, sku))::INT AS sales_rank,
       sku, orders_count, items_sold, gross::DOUBLE AS gross_revenue_eur
FROM totals
QUALIFY sales_rank <= 5
