-- uses: record_lines, flagged_customers, refund_totals
WITH kept AS (
    SELECT *
    FROM (SELECT *, unnest([true, false]) AS exclude_negative_prices FROM record_lines)
    WHERE payment_status IN ('paid', 'pending') AND order_id IS NOT NULL
      AND (price >= 0 OR (price < 0 AND NOT exclude_negative_prices))
    QUALIFY row_number() OVER (
        PARTITION BY payment_status, exclude_negative_prices, order_id
        ORDER BY order_time NULLS LAST, source_file, record_pos, item_pos
    ) = 1
)
SELECT payment_status, exclude_inactive_customers, exclude_negative_prices, order_date AS date, city, channel,
       count(DISTINCT order_id) AS orders_count,
       count(DISTINCT customer_id) AS unique_customers,
       coalesce(sum(qty), 0)::BIGINT AS items_sold,
       round_even(sum(value), 2)::DOUBLE AS gross_revenue_eur,
       round_even(coalesce(sum(refunds), 0), 2)::DOUBLE AS refunds_eur,
       (round_even(sum(value), 2) + round_even(coalesce(sum(refunds), 0), 2))::DOUBLE AS net_revenue_eur
FROM kept
JOIN (SELECT *, unnest([true, false]) AS exclude_inactive_customers FROM flagged_customers) USING (customer_id)
LEFT JOIN refund_totals USING (order_id)
WHERE channel IS NOT NULL AND order_date IS NOT NULL AND city IS NOT NULL AND (active OR NOT exclude_inactive_customers)
GROUP BY ALL
