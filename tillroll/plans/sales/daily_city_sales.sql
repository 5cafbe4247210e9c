-- uses: summary_rows
SELECT date, city, channel, orders_count, unique_customers, items_sold, COLUMNS('_eur$')::DOUBLE FROM summary_rows
