-- uses: whole_orders, parsed_refunds
WITH dated AS (
    SELECT *, date_trunc('week', order_date)::DATE AS order_week FROM whole_orders WHERE order_date IS NOT NULL
),
cells AS (
    SELECT order_week, greatest(floor((refund_time::DATE - order_date) / 7), -1)::INT AS lag_weeks,
           count(*) AS refund_rows, sum(euros) AS refunds
    FROM dated
    JOIN parsed_refunds USING (order_id)
    WHERE euros IS NOT NULL AND refund_time IS NOT NULL
    GROUP BY ALL
)
SELECT order_week, lag_weeks, refund_rows,
       round_even(refunds, 2)::DOUBLE AS refunds_eur,
       round_even(sum(refunds) OVER (PARTITION BY order_week ORDER BY lag_weeks), 2)::DOUBLE AS cumulative_refunds_eur,
       round_even(gross, 2)::DOUBLE AS week_gross_eur
FROM cells
JOIN (SELECT order_week, sum(gross) AS gross FROM dated GROUP BY order_week) USING (order_week)
