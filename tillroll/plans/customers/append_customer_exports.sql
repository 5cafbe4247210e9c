SELECT 1 AS export_no, * FROM customer_records
UNION ALL
SELECT 2, * FROM customer_refresh
