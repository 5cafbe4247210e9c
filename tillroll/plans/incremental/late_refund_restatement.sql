-- uses: sales, parsed_refunds
WITH early_refunds AS (
    SELECT order_id, sum(euros) AS early
    FROM parsed_refunds
    WHERE refund_time < TIMESTAMP '2025-06-01'
    GROUP BY order_id
),
totals AS (
    SELECT date, city, channel, round_even(sum(gross), 2) AS gross,
           round_even(coalesce(sum(early), 0), 2) AS published, round_even(sum(refunds), 2) AS restated
    FROM sales
    LEFT JOIN early_refunds USING (order_id)
    GROUP BY date, city, channel
)
SELECT date, city, channel, published::DOUBLE AS old_refunds_eur, restated::DOUBLE AS new_refunds_eur,
       (gross + published)::DOUBLE AS old_net_eur, (gross + restated)::DOUBLE AS new_net_eur
FROM totals
WHERE published <> restated
