WITH profiles (table_name, column_names, row_count, filled, distinct_counts) AS (
    SELECT 'order_records',
           ['order_id', 'customer_id', 'channel', 'created_at', 'payment_status', 'items', 'source_file', 'record_pos'],
           count(*),
           [count(order_id), count(customer_id), count(channel), count(created_at), count(payment_status),
            count(items), count(source_file), count(record_pos)],
           [count(DISTINCT order_id), count(DISTINCT customer_id), count(DISTINCT channel), count(DISTINCT created_at),
            count(DISTINCT payment_status), NULL, count(DISTINCT source_file), count(DISTINCT record_pos)]
    FROM order_records
    UNION ALL
    SELECT 'customer_records', ['customer_id', 'city', 'is_active'], count(*),
           [count(customer_id), count(city), count(is_active)],
           [count(DISTINCT customer_id), count(DISTINCT city), count(DISTINCT is_active)]
    FROM customer_records
    UNION ALL
    SELECT 'refund_records', ['order_id', 'amount', 'created_at'], count(*),
           [count(order_id), count(amount), count(created_at)],
           [count(DISTINCT order_id), count(DISTINCT amount), count(DISTINCT created_at)]
    FROM refund_records
)
SELECT table_name, unnest(column_names) AS column_name, row_count, len(column_names)::INT AS column_count,
       row_count - unnest(filled) AS null_count, unnest(distinct_counts) AS distinct_count
FROM profiles
