-- The rows of both customer exports, with the flag as a boolean.
SELECT *, coalesce(regexp_full_match(lower(is_active),
       '[\pZ\t-\r\x1c-\x1f\x85]*(1|true|yes|y|t)[\pZ\t-\r\x1c-\x1f\x85]*'), false) AS active
FROM (SELECT 1 AS export_no, * FROM customer_records UNION ALL SELECT 2, * FROM customer_refresh)
