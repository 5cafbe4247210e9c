-- uses: timed_records, record_lines, flagged_customers, order_table_rows
WITH legacy_lines AS (
    SELECT r.*, coalesce(qty, 0) AS qty, coalesce(value, 0) AS value
    FROM timed_records r
    LEFT JOIN record_lines l USING (source_file, record_pos)
    WHERE r.payment_status = 'paid' AND r.order_id IS NOT NULL AND coalesce(price, 0) >= 0
    QUALIFY row_number() OVER (PARTITION BY r.order_id
        ORDER BY r.order_time NULLS LAST, source_file, record_pos, item_pos) = 1
),
legacy AS (
    SELECT order_id, count(*) AS n, sum(qty)::BIGINT AS items, sum(round_even(value, 2)) AS gross,
           list_sort(list(DISTINCT (customer_id, city, channel, order_date))) AS attributes
    FROM legacy_lines
    JOIN flagged_customers USING (customer_id)
    WHERE channel IS NOT NULL AND created_at IS NOT NULL AND (active OR is_active IS NULL)
    GROUP BY order_id
),
present AS (
    SELECT order_id, count(*) AS n, sum(items_sold)::BIGINT AS items, sum(gross_revenue_eur) AS gross,
           list_sort(list(DISTINCT (customer_id, city, channel, order_date))) AS attributes
    FROM order_table_rows
    GROUP BY order_id
)
SELECT order_id,
       CASE
           WHEN present.n IS NULL THEN 'only_old'
           WHEN legacy.n IS NULL THEN 'only_new'
           WHEN legacy.n <> present.n THEN 'row_count'
           WHEN legacy.items <> present.items OR abs(legacy.gross - present.gross) > 0.01 THEN 'values'
           WHEN legacy.attributes IS DISTINCT FROM present.attributes THEN 'attributes'
       END AS difference,
       coalesce(legacy.n, 0) AS old_rows, coalesce(present.n, 0) AS new_rows,
       legacy.items AS old_items, present.items AS new_items,
       legacy.gross::DOUBLE AS old_gross_eur, present.gross::DOUBLE AS new_gross_eur
FROM legacy
FULL JOIN present USING (order_id)
WHERE difference IS NOT NULL
