-- uses: parsed_refunds, sales
WITH judged AS (
    SELECT *, date_trunc('month', refund_time)::DATE AS refund_month,
           CASE
               WHEN order_id IS NULL THEN 'no_order_id'
               WHEN order_id IN (SELECT order_id FROM sales) THEN 'counted'
               WHEN order_id IN (SELECT order_id FROM order_records) THEN 'dropped_order'
               ELSE 'unknown_order'
           END AS outcome
    FROM parsed_refunds
)
SELECT refund_month, outcome,
       count(*) AS refund_rows,
       count(*) - count(DISTINCT (order_id, amount, created_at)) AS repeated_rows,
       count(*) - count(euros) AS unreadable_amounts,
       count(*) FILTER (euros > 0) AS positive_amounts,
       round_even(coalesce(sum(euros), 0), 2)::DOUBLE AS amount_eur
FROM judged
GROUP BY refund_month, outcome
