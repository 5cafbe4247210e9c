-- uses: record_lines
SELECT source_file, record_pos, r.order_id, r.customer_id, r.channel, r.created_at, r.payment_status,
       item_pos, qty AS item_qty, sku AS item_sku, unit_price AS item_unit_price
FROM order_records r
LEFT JOIN record_lines USING (source_file, record_pos)
