-- The valid lines of each order's earliest paid copy, numbered from 1.
-- uses: record_lines
SELECT *, row_number() OVER (PARTITION BY source_file, record_pos ORDER BY item_pos) AS line_no
FROM record_lines
WHERE payment_status = 'paid' AND price >= 0 AND order_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY order_time NULLS LAST, source_file, record_pos) = 1
