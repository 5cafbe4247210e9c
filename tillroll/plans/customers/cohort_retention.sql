-- uses: whole_orders
WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM whole_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sized AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size FROM dated)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention,
       count(*) AS orders_count, round_even(sum(gross), 2)::DOUBLE AS gross_revenue_eur
FROM sized
GROUP BY cohort_month, months_since, cohort_size
