-- uses: whole_orders, parsed_refunds, refund_totals
SELECT order_id, customer_id,
       round_even(gross, 2)::DOUBLE AS gross_eur,
       round_even(refunds, 2)::DOUBLE AS refunds_eur,
       (round_even(gross, 2) + round_even(refunds, 2))::DOUBLE AS net_eur,
       refund_rows,
       round_even(gross, 2) + round_even(refunds_once, 2) >= 0 AS explained_by_repeats
FROM whole_orders
JOIN refund_totals USING (order_id)
JOIN (
    SELECT order_id, sum(euros) AS refunds_once FROM (SELECT DISTINCT * FROM parsed_refunds) GROUP BY order_id
) USING (order_id)
WHERE refunds_eur < 0 AND net_eur < 0
