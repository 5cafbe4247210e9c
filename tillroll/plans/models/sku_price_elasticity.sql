-- uses: order_lines
WITH priced AS (
    SELECT sku, qty, price::DECIMAL(30, 6) AS price FROM order_lines WHERE sku IS NOT NULL AND qty > 0 AND price > 0
),
medians AS (SELECT sku, list_sort(list(price))[(count(*) + 1) // 2] AS middle FROM priced GROUP BY sku)
SELECT sku, count(*) AS line_count,
       round(regr_slope(ln(qty), ln(price)), 6) + 0 AS elasticity,
       round(regr_intercept(ln(qty), ln(price)), 6) + 0 AS intercept
FROM priced
JOIN medians USING (sku)
WHERE 2 * price >= middle AND price <= 2 * middle
GROUP BY sku
HAVING count(*) >= 30 AND count(DISTINCT price) >= 2
