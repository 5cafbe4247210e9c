-- uses: basket_lines
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM basket_lines),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted a
    JOIN counted b ON a.order_id = b.order_id AND a.sku < b.sku
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *, baskets_both / baskets_a AS confidence_a_to_b, baskets_both / baskets_b AS confidence_b_to_a,
       baskets_both * (SELECT count(DISTINCT order_id) FROM basket_lines) / (baskets_a * baskets_b) AS lift
FROM pairs
