-- uses: order_record_fates, order_lines, flagged_exports
SELECT customer_id, count(*) AS orders_count, round_even(sum(value), 2)::DOUBLE AS gross_eur,
       max(order_date) AS last_order_date, fate AS reason,
       EXISTS (
           FROM flagged_exports e WHERE export_no = 2 AND e.customer_id = l.customer_id AND active AND city IS NOT NULL
       ) AS restored_by_refresh
FROM order_lines l
JOIN order_record_fates USING (source_file, record_pos)
WHERE line_no = 1 AND order_date IS NOT NULL AND fate IN ('unknown_customer', 'inactive_customer', 'no_city')
GROUP BY customer_id, fate
