-- The exact refunds of each order id.
-- uses: parsed_refunds
SELECT order_id, coalesce(sum(euros), 0) AS refunds, count(*) AS refund_rows FROM parsed_refunds GROUP BY order_id
