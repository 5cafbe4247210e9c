-- uses: sales
SELECT month, city, channel,
       count(DISTINCT order_id) AS orders_count,
       count(DISTINCT customer_id) AS unique_customers,
       sum(qty)::BIGINT AS items_sold,
       round_even(sum(gross), 2)::DOUBLE AS gross_revenue_eur,
       round_even(sum(refunds), 2)::DOUBLE AS refunds_eur,
       (round_even(sum(gross), 2) + round_even(sum(refunds), 2))::DOUBLE AS net_revenue_eur
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM sales)
GROUP BY CUBE (month, city, channel)
HAVING count(*) > 0
