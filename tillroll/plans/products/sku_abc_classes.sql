-- uses: order_lines
WITH totals AS (
    SELECT sku, sum(qty)::BIGINT AS items_sold, round_even(sum(value), 2) AS gross
    FROM order_lines
    WHERE sku IS NOT NULL AND qty > 0
    GROUP BY sku
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(gross) OVER best_first AS running,
           sum(gross) OVER () AS total
    FROM totals
    WINDOW best_first AS (ORDER BY gross DESC, sku)
)
SELECT sku, items_sold, gross::DOUBLE AS gross_revenue_eur, sales_rank,
       running::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE
           WHEN 100 * (running - gross) < 80 * total THEN 'A'
           WHEN 100 * (running - gross) < 95 * total THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
