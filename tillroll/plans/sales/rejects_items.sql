-- uses: record_lines
SELECT channel, created_at, customer_id, order_id, payment_status,
       qty AS item_qty, sku AS item_sku, unit_price AS item_unit_price
FROM record_lines
WHERE payment_status = 'paid' AND price < 0
