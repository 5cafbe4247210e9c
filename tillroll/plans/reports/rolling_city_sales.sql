-- uses: sales
SELECT DISTINCT date, city,
       count(DISTINCT order_id) OVER last_week AS orders_7d,
       count(DISTINCT customer_id) OVER last_week AS customers_7d,
       (round_even(sum(gross) OVER last_week, 2) + round_even(sum(refunds) OVER last_week, 2))::DOUBLE AS net_7d_eur,
       (round_even(sum(gross) OVER in_month, 2) + round_even(sum(refunds) OVER in_month, 2))::DOUBLE
           AS net_month_to_date_eur
FROM sales
WINDOW last_week AS (PARTITION BY city ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       in_month AS (PARTITION BY city, date_trunc('month', date) ORDER BY date)
