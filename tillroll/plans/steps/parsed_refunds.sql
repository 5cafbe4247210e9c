-- Refund rows with their exact amount and their time, each null where unreadable.
SELECT *,
       CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(amount) AS DECIMAL(18, 6))
       END AS euros,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?') AND created_at NOT LIKE '0000%'
            THEN try_strptime(created_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
       END AS refund_time
FROM refund_records
