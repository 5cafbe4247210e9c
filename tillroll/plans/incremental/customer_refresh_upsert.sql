-- uses: flagged_exports
WITH best AS (
    SELECT * FROM flagged_exports
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_no, customer_id ORDER BY active DESC, city NULLS LAST) = 1
)
SELECT customer_id, if(fresh.active IS NULL, kept.city, fresh.city) AS city,
       coalesce(fresh.active, kept.active) AS is_active,
       CASE
           WHEN kept.active IS NULL THEN 'inserted'
           WHEN fresh.active IS NULL THEN 'absent'
           WHEN kept.active <> fresh.active OR kept.city IS DISTINCT FROM fresh.city THEN 'updated'
           ELSE 'unchanged'
       END AS change
FROM (FROM best WHERE export_no = 1) kept
FULL JOIN (FROM best WHERE export_no = 2) fresh USING (customer_id)
