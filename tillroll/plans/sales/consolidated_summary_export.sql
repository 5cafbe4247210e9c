-- uses: summary_csv_lines
SELECT 1::BIGINT AS line_no,
       'date;city;channel;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur'
           AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY date, city, channel), line FROM summary_csv_lines
