-- The daily summary with its money as decimals.
-- uses: sales
SELECT *, gross_revenue_eur + refunds_eur AS net_revenue_eur
FROM (
    SELECT date, city, channel,
           count(DISTINCT order_id) AS orders_count,
           count(DISTINCT customer_id) AS unique_customers,
           sum(qty)::BIGINT AS items_sold,
           round_even(sum(gross), 2) AS gross_revenue_eur,
           round_even(sum(refunds), 2) AS refunds_eur
    FROM sales
    GROUP BY date, city, channel
)
