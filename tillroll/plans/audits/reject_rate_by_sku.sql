-- uses: record_lines
SELECT sku, count(*) AS line_count,
       count(*) FILTER (price < 0) AS rejected_lines,
       count(*) FILTER (price IS NULL) AS unpriced_lines,
       count(*) FILTER (price = 0) AS free_lines,
       rejected_lines / line_count AS reject_rate,
       count(DISTINCT order_id) FILTER (price < 0) AS orders_affected,
       round_even(sum(if(price < 0, value, 0)), 2)::DOUBLE AS rejected_eur
FROM record_lines
WHERE payment_status = 'paid'
GROUP BY sku
