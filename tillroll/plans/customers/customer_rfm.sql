-- uses: whole_orders, flagged_customers, refund_totals
WITH buyers AS (
    SELECT customer_id, max(order_date) AS last_date, count(*) AS orders_count,
           round_even(sum(gross), 2) + round_even(coalesce(sum(refunds), 0), 2) AS net
    FROM whole_orders
    LEFT JOIN refund_totals USING (order_id)
    WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM flagged_customers WHERE active)
    GROUP BY customer_id
)
SELECT customer_id, (max(last_date) OVER () - last_date)::INT AS recency_days, orders_count,
       net::DOUBLE AS net_revenue_eur,
       (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
