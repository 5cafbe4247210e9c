-- uses: whole_orders, flagged_customers, refund_totals
SELECT order_id, customer_id, city, channel, order_date, line_count, items_sold,
       round_even(gross, 2)::DOUBLE AS gross_revenue_eur,
       round_even(coalesce(refunds, 0), 2)::DOUBLE AS refunds_eur,
       (round_even(gross, 2) + round_even(coalesce(refunds, 0), 2))::DOUBLE AS net_revenue_eur
FROM whole_orders
JOIN flagged_customers USING (customer_id)
LEFT JOIN refund_totals USING (order_id)
WHERE channel IS NOT NULL AND created_at IS NOT NULL AND active
