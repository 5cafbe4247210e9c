-- uses: order_table_rows
SELECT * EXCLUDE (source_file) REPLACE (gross_revenue_eur::DOUBLE AS gross_revenue_eur) FROM order_table_rows
