-- uses: record_lines, order_table_rows, summary_rows
SELECT 'rejects_items' AS output, count(*) AS row_count, coalesce(sum(qty), 0)::BIGINT AS items,
       coalesce(sum(value), 0)::DOUBLE AS gross_eur, NULL::DOUBLE AS net_eur
FROM record_lines
WHERE payment_status = 'paid' AND price < 0
UNION ALL
SELECT 'orders_clean', count(*), coalesce(sum(items_sold), 0)::BIGINT, coalesce(sum(gross_revenue_eur), 0)::DOUBLE, NULL
FROM order_table_rows
UNION ALL
SELECT unnest(['daily_city_sales', 'daily_summary_export', 'consolidated_summary_export']),
       count(*), coalesce(sum(items_sold), 0)::BIGINT,
       coalesce(sum(gross_revenue_eur), 0)::DOUBLE, coalesce(sum(net_revenue_eur), 0)::DOUBLE
FROM summary_rows
