-- uses: timed_records, record_lines
SELECT date_trunc('hour', r.order_time) AS hour_start, r.channel,
       count(DISTINCT (source_file, record_pos)) AS paid_records,
       count(item_pos) AS line_count,
       count(*) FILTER (price < 0) AS rejected_lines,
       round_even(sum(if(price >= 0, value, 0)), 2)::DOUBLE AS valid_gross_eur,
       rejected_lines >= 2 AND 20 * rejected_lines > line_count AS alert
FROM timed_records r
LEFT JOIN record_lines USING (source_file, record_pos)
WHERE r.payment_status = 'paid' AND r.order_time IS NOT NULL
GROUP BY hour_start, r.channel
