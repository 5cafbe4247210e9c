-- The current customer rows, with the flag as a boolean.
-- uses: flagged_exports
SELECT customer_id, city, is_active, active FROM flagged_exports WHERE export_no = 1
