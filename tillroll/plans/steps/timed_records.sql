-- Order records with their time, which is null where created_at is unreadable.
SELECT *,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?') AND created_at NOT LIKE '0000%'
            THEN try_strptime(created_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
       END AS order_time,
       order_time::DATE AS order_date
FROM order_records
