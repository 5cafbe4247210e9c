-- uses: order_table_rows
SELECT * EXCLUDE (source_file) REPLACE (gross_revenue_eur::DOUBLE AS gross_revenue_eur),
       CASE WHEN source_file < 'orders_2025-05' THEN 1 WHEN source_file < 'orders_2025-06' THEN 2 ELSE 3 END AS delivery
FROM order_table_rows
