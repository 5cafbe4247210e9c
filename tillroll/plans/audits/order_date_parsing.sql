-- uses: timed_records
WITH split AS (
    SELECT *, regexp_extract(
        regexp_replace(created_at, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        '(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?$',
        ['y', 'm', 'd']
    ) AS parts
    FROM timed_records
)
SELECT source_file, record_pos, created_at, order_date AS strict_date,
       try(make_date(nullif(TRY_CAST(parts.y AS INT), 0), coalesce(TRY_CAST(parts.m AS INT), 1),
           coalesce(TRY_CAST(parts.d AS INT), 1))) AS lenient_date,
       replace(order_date::VARCHAR, '-', '') AS day_key,
       CASE
           WHEN created_at IS NULL THEN 'missing'
           WHEN strict_date IS NOT NULL THEN 'strict'
           WHEN lenient_date IS NOT NULL THEN 'lenient'
           ELSE 'unreadable'
       END AS verdict
FROM split
