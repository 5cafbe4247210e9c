-- uses: record_lines, order_lines, sales
WITH bucketed AS (
    SELECT l.source_file, l.value, s.sale_rows,
           CASE
               WHEN l.payment_status IS DISTINCT FROM 'paid' THEN 'unpaid'
               WHEN l.price IS NULL OR l.price < 0 THEN 'rejected'
               WHEN l.order_id IS NULL THEN 'no_id'
               WHEN k.line_no IS NULL THEN 'duplicate'
               WHEN k.line_no > 1 THEN 'later_lines'
               WHEN s.sale_rows IS NULL THEN 'excluded'
               ELSE 'kept'
           END AS bucket
    FROM record_lines l
    LEFT JOIN order_lines k USING (source_file, record_pos, item_pos)
    LEFT JOIN (SELECT order_id, count(*) AS sale_rows FROM sales GROUP BY order_id) s ON s.order_id = l.order_id
)
SELECT source_file,
       coalesce(sum(value), 0)::DOUBLE AS submitted_eur,
       sum(if(bucket = 'unpaid', value, 0))::DOUBLE AS unpaid_eur,
       sum(if(bucket = 'rejected', value, 0))::DOUBLE AS rejected_eur,
       sum(if(bucket = 'no_id', value, 0))::DOUBLE AS no_id_eur,
       sum(if(bucket = 'duplicate', value, 0))::DOUBLE AS duplicate_eur,
       sum(if(bucket = 'later_lines', value, 0))::DOUBLE AS later_lines_eur,
       sum(if(bucket = 'excluded', value, 0))::DOUBLE AS excluded_eur,
       sum(if(bucket = 'kept', value, 0))::DOUBLE AS kept_eur,
       sum(if(bucket = 'kept', value * sale_rows, 0))::DOUBLE AS reported_eur
FROM (SELECT DISTINCT source_file FROM order_records)
LEFT JOIN bucketed USING (source_file)
GROUP BY source_file
