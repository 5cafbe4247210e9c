-- uses: order_lines, refund_totals
WITH products AS (
    SELECT order_id, sku, sum(value) AS gross, (greatest(gross, 0) * 1000000)::HUGEINT AS worth,
           (round_even(coalesce(any_value(refunds), 0), 2) * 100)::HUGEINT AS cents
    FROM order_lines LEFT JOIN refund_totals USING (order_id)
    GROUP BY order_id, sku
), weighted AS (
    SELECT *, if(max(worth) OVER (PARTITION BY order_id) > 0, worth, 1) AS weight FROM products
), divided AS (
    SELECT *, abs(cents) * weight // sum(weight) OVER (PARTITION BY order_id) AS whole,
           abs(cents) * weight % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM weighted
), shares AS (
    SELECT *, whole + (row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, sku NULLS LAST)
                       <= abs(cents) - sum(whole) OVER (PARTITION BY order_id))::INT AS share
    FROM divided
), totals AS (
    SELECT sku, count(*) AS orders_count, round_even(sum(gross), 2) AS earned,
           sum(sign(cents) * share)::BIGINT * 0.01 AS refunded
    FROM shares
    GROUP BY sku
)
SELECT sku, orders_count, earned::DOUBLE AS gross_revenue_eur, refunded::DOUBLE AS refunds_eur,
       (earned + refunded)::DOUBLE AS net_revenue_eur
FROM totals
