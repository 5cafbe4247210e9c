-- One row per order, totalling all its valid lines.
-- uses: order_lines
SELECT order_id, customer_id, channel, created_at, order_time, order_date, source_file, record_pos,
       count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS items_sold, sum(value) AS gross
FROM order_lines
GROUP BY ALL
