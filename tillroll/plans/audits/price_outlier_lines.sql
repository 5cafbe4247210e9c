-- uses: record_lines
WITH priced AS (SELECT * FROM record_lines WHERE payment_status = 'paid' AND sku IS NOT NULL AND price > 0),
medians AS (
    SELECT sku, list_sort(list(price::DECIMAL(30, 6)))[(count(*) + 1) // 2] AS middle
    FROM priced
    GROUP BY sku
    HAVING count(*) >= 5
)
SELECT source_file, record_pos, item_pos, order_id, sku, unit_price, middle::DOUBLE AS median_price,
       if(price > middle, 'high', 'low') AS direction
FROM priced
JOIN medians USING (sku)
WHERE price >= 5 * middle OR 5 * price::DECIMAL(30, 6) <= middle
