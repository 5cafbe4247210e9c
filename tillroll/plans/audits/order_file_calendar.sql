-- uses: timed_records
WITH filed AS (
    SELECT order_date, TRY_CAST(regexp_extract(source_file, '^orders_(\d{4}-\d\d-\d\d)\.json$', 1) AS DATE) AS file_date
    FROM timed_records
    WHERE file_date IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS date FROM filed)
SELECT date,
       (SELECT count(*) FROM filed WHERE file_date = date) AS file_records,
       (SELECT count(*) FROM filed WHERE order_date = date) AS dated_records,
       CASE
           WHEN date IN (SELECT file_date FROM filed) THEN 'delivered'
           WHEN date IN (SELECT order_date FROM filed) THEN 'covered_elsewhere'
           ELSE 'missing'
       END AS status
FROM calendar
