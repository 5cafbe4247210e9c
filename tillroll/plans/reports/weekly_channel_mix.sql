-- uses: summary_rows
WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, city,
           sum(if(channel = 'web', net_revenue_eur, 0)) AS web,
           sum(if(channel = 'app', net_revenue_eur, 0)) AS app,
           sum(net_revenue_eur) AS total,
           sum(if(channel = 'app', orders_count, 0)) / sum(orders_count) AS app_order_share
    FROM summary_rows
    GROUP BY ALL
)
SELECT w.week_start, w.city, w.web::DOUBLE AS web_net_eur, w.app::DOUBLE AS app_net_eur,
       (w.total - w.web - w.app)::DOUBLE AS other_net_eur, w.total::DOUBLE AS total_net_eur,
       w.app_order_share, (w.total - earlier.total)::DOUBLE AS change_eur
FROM weekly w
LEFT JOIN weekly earlier ON earlier.city = w.city AND earlier.week_start = w.week_start - 7
