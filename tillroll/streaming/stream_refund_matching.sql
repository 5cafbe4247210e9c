-- uses: timed_records, parsed_refunds
SELECT r.order_id, coalesce(euros, 0)::DOUBLE AS amount_eur, refund_time, order_time,
       CASE
           WHEN paid.order_id IS NULL THEN 'no_paid_order'
           WHEN refund_time IS NULL OR order_time IS NULL THEN 'undated'
           WHEN refund_time < order_time THEN 'before_order'
           WHEN refund_time <= order_time + INTERVAL 30 DAYS THEN 'in_window'
           ELSE 'after_window'
       END AS outcome
FROM parsed_refunds r
LEFT JOIN (
    SELECT order_id, min(order_time) AS order_time FROM timed_records WHERE payment_status = 'paid' GROUP BY order_id
) paid ON paid.order_id = r.order_id
