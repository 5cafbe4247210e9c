-- uses: flagged_exports
WITH sides AS (
    SELECT customer_id,
           count(*) FILTER (export_no = 1) AS old_rows,
           count(*) FILTER (export_no = 2) AS new_rows,
           count(*) FILTER (export_no = 1 AND active) AS old_active_rows,
           count(*) FILTER (export_no = 2 AND active) AS new_active_rows,
           list_sort(list((city, active)) FILTER (export_no = 1)) AS old_values,
           list_sort(list((city, active)) FILTER (export_no = 2)) AS new_values
    FROM flagged_exports
    GROUP BY customer_id
)
SELECT customer_id,
       CASE
           WHEN new_rows = 0 THEN 'only_old'
           WHEN old_rows = 0 THEN 'only_new'
           WHEN old_rows <> new_rows THEN 'row_count'
           ELSE 'values'
       END AS difference,
       old_rows, new_rows, old_active_rows, new_active_rows
FROM sides
WHERE old_values IS DISTINCT FROM new_values
