SELECT order_id,
       count(*) AS copies,
       count(DISTINCT (customer_id, channel, created_at, payment_status, items)) AS versions,
       min(source_file) AS first_file,
       max(source_file) AS last_file,
       count(DISTINCT [customer_id]) > 1 AS customer_differs,
       count(DISTINCT [channel]) > 1 AS channel_differs,
       count(DISTINCT [created_at]) > 1 AS time_differs,
       count(DISTINCT [payment_status]) > 1 AS status_differs,
       count(DISTINCT [items]) > 1 AS items_differ
FROM order_records
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
