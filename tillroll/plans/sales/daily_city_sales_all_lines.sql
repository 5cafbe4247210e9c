-- uses: sales, whole_orders
SELECT date, city, s.channel,
       count(DISTINCT order_id) AS orders_count,
       count(DISTINCT s.customer_id) AS unique_customers,
       sum(w.items_sold)::BIGINT AS items_sold,
       round_even(sum(w.gross), 2)::DOUBLE AS gross_revenue_eur,
       round_even(sum(refunds), 2)::DOUBLE AS refunds_eur,
       (round_even(sum(w.gross), 2) + round_even(sum(refunds), 2))::DOUBLE AS net_revenue_eur,
       round_even(sum(w.gross - s.gross), 2)::DOUBLE AS missed_gross_eur
FROM sales s
JOIN whole_orders w USING (order_id)
GROUP BY date, city, s.channel
