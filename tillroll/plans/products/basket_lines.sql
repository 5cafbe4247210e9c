-- One row per order and distinct product.
-- uses: order_lines
SELECT DISTINCT order_id, sku FROM order_lines WHERE sku IS NOT NULL
