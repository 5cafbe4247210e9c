-- One row per list member, with its exact price and value.
-- uses: timed_records
SELECT * EXCLUDE (item), item.qty, item.sku, item.unit_price,
       TRY_CAST(item.unit_price::VARCHAR AS DECIMAL(18, 6)) AS price,
       coalesce(item.qty * price, 0) AS value
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS item_pos
    FROM timed_records
)
