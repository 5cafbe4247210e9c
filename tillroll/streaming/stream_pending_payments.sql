-- uses: timed_records
WITH used AS (SELECT * FROM timed_records WHERE order_id IS NOT NULL AND order_time IS NOT NULL),
pending AS (
    SELECT order_id, min(order_time) AS pending_at FROM used WHERE payment_status = 'pending' GROUP BY order_id
),
settled AS (
    SELECT p.order_id, pending_at, min(order_time) AS paid_at
    FROM pending p
    LEFT JOIN used u ON u.order_id = p.order_id AND payment_status = 'paid' AND order_time >= pending_at
    GROUP BY p.order_id, pending_at
)
SELECT *, date_diff('second', pending_at, paid_at) AS wait_seconds,
       CASE
           WHEN paid_at <= pending_at + INTERVAL 1 DAY THEN 'paid_in_time'
           WHEN paid_at IS NOT NULL THEN 'paid_late'
           WHEN (SELECT max(order_time) FROM used) > pending_at + INTERVAL 1 DAY THEN 'overdue'
           ELSE 'waiting'
       END AS outcome
FROM settled
