SELECT (row_number() OVER (ORDER BY order_id NULLS LAST, created_at NULLS LAST, source_file, record_pos))::INT
       AS row_no,
       order_id, customer_id, channel, created_at, payment_status, len(items)::INT AS item_count, source_file,
       record_pos
FROM order_records
QUALIFY row_no <= 50
