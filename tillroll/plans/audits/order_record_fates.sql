-- uses: timed_records, record_lines, whole_orders, flagged_customers
SELECT source_file, record_pos, order_id,
       CASE
           WHEN payment_status IS DISTINCT FROM 'paid' THEN 'not_paid'
           WHEN coalesce(len(items), 0) = 0 THEN 'no_items'
           WHEN NOT EXISTS (
               FROM record_lines l WHERE l.source_file = r.source_file AND l.record_pos = r.record_pos AND price >= 0
           ) THEN 'no_valid_item'
           WHEN order_id IS NULL THEN 'no_order_id'
           WHEN NOT EXISTS (
               FROM whole_orders w WHERE w.source_file = r.source_file AND w.record_pos = r.record_pos
           ) THEN 'duplicate'
           WHEN customer_id IS NULL OR channel IS NULL OR created_at IS NULL THEN 'null_key'
           WHEN NOT EXISTS (FROM flagged_customers c WHERE c.customer_id = r.customer_id) THEN 'unknown_customer'
           WHEN NOT EXISTS (FROM flagged_customers c WHERE c.customer_id = r.customer_id AND active)
               THEN 'inactive_customer'
           WHEN order_time IS NULL THEN 'unreadable_date'
           WHEN NOT EXISTS (
               FROM flagged_customers c WHERE c.customer_id = r.customer_id AND active AND city IS NOT NULL
           ) THEN 'no_city'
           ELSE 'reported'
       END AS fate
FROM timed_records r
