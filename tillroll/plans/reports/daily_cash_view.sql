-- uses: sales, parsed_refunds
WITH bookings AS (
    SELECT date, city, channel, gross, 0 AS refunded FROM sales
    UNION ALL
    SELECT coalesce(refund_time::DATE, date), city, channel, 0, coalesce(euros, 0)
    FROM sales JOIN parsed_refunds USING (order_id)
)
SELECT date, city, channel,
       round_even(sum(gross), 2)::DOUBLE AS gross_revenue_eur,
       round_even(sum(refunded), 2)::DOUBLE AS refunds_eur,
       (round_even(sum(gross), 2) + round_even(sum(refunded), 2))::DOUBLE AS net_revenue_eur
FROM bookings
GROUP BY date, city, channel
