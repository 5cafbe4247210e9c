-- uses: record_lines
SELECT order_id, qty AS item_qty, unit_price AS item_unit_price, (qty * price)::DOUBLE AS line_gross
FROM record_lines
WHERE payment_status = 'paid' AND price >= 0
