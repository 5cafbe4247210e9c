WITH folders AS (
    SELECT regexp_extract(path, '(?s)^(.*)/', 1) AS folder, list(string_split(path, '/')[-1]) AS names
    FROM landing_files
    GROUP BY folder
),
checked AS (
    SELECT *,
           list_contains(names, 'customers.csv') AS has_customers,
           list_contains(names, 'refunds.csv') AS has_refunds,
           [printf('%02d', d) FOR d IN range(1, 32) IF NOT list_contains(names, printf('orders_2025-03-%02d.json', d))]
               AS missing
    FROM folders
)
SELECT folder, has_customers, has_refunds,
       31 - len(missing) AS daily_files,
       coalesce(array_to_string(missing, ','), '') AS missing_days,
       len(names) - daily_files - has_customers::INT - has_refunds::INT AS ignored_files,
       has_customers AND daily_files > 0 AS runnable
FROM checked
