-- uses: flagged_customers
SELECT customer_id, city, is_active AS is_active_raw, active AS is_active FROM flagged_customers
