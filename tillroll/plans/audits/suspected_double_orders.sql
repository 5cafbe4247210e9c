-- uses: order_lines
WITH baskets AS (
    SELECT order_id, customer_id, order_time, list_sort(list((sku, qty, price))) AS basket, sum(value) AS gross
    FROM order_lines
    WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id,
       date_diff('second', lag(order_time) OVER alike, order_time) AS gap_seconds,
       round_even(gross, 2)::DOUBLE AS gross_eur
FROM baskets
WINDOW alike AS (PARTITION BY customer_id, basket ORDER BY order_time, order_id)
QUALIFY gap_seconds <= 300
