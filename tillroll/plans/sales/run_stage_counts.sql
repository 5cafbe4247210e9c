-- uses: record_lines, flagged_customers
WITH paid_lines AS (SELECT * FROM record_lines WHERE payment_status = 'paid'),
first_lines AS (
    SELECT * FROM paid_lines WHERE price >= 0
    QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY order_time NULLS LAST, source_file, record_pos, item_pos) = 1
),
keyed AS (
    SELECT * FROM first_lines
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND channel IS NOT NULL AND created_at IS NOT NULL
),
joined AS (SELECT * FROM keyed LEFT JOIN flagged_customers USING (customer_id)),
counts (step, stage, rows_out) AS (
    SELECT 0, 'input', count(*) FROM order_records
    UNION ALL SELECT 1, 'paid', count(*) FROM order_records WHERE payment_status = 'paid'
    UNION ALL SELECT 2, 'explode', count(*) FROM paid_lines
    UNION ALL SELECT 3, 'negative_price', count(*) FROM paid_lines WHERE price >= 0 OR price IS NULL
    UNION ALL SELECT 4, 'null_price', count(*) FROM paid_lines WHERE price >= 0
    UNION ALL SELECT 5, 'deduplicate', count(*) FROM first_lines
    UNION ALL SELECT 6, 'null_keys', count(*) FROM keyed
    UNION ALL SELECT 7, 'join_customers', count(*) FROM joined
    UNION ALL SELECT 8, 'active', count(*) FROM joined WHERE active
    UNION ALL SELECT 9, 'summary_keys', count(*)
    FROM joined WHERE active AND city IS NOT NULL AND order_date IS NOT NULL
)
SELECT step, stage, lag(rows_out) OVER (ORDER BY step) AS rows_in, rows_out, rows_in - rows_out AS rows_removed
FROM counts
QUALIFY step > 0
