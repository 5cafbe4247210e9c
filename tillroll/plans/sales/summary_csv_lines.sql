-- Each summary row as a CSV record, beside the header that precedes it.
-- uses: summary_rows
SELECT date, city, channel,
       'date;city;channel;orders_count;unique_customers;items_sold;gross_revenue_eur;refunds_eur;net_revenue_eur'
           AS header,
       concat_ws(
           ';',
           date,
           if(regexp_matches(city, '[;"\r\n]'), '"' || replace(city, '"', '""') || '"', city),
           if(regexp_matches(channel, '[;"\r\n]'), '"' || replace(channel, '"', '""') || '"', channel),
           orders_count, unique_customers, items_sold, gross_revenue_eur, refunds_eur, net_revenue_eur
       ) AS line
FROM summary_rows
