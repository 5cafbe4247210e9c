-- However the rows arrive, the stream ends in the batch summary.
-- uses: daily_city_sales
SELECT * FROM daily_city_sales
