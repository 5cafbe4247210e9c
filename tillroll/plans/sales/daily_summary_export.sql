-- uses: summary_csv_lines
WITH named AS (
    SELECT 'daily_summary_' || replace(date::VARCHAR, '-', '') || '.csv' AS file_name, * FROM summary_csv_lines
)
SELECT DISTINCT file_name, 1::BIGINT AS line_no, header AS line FROM named
UNION ALL
SELECT file_name, 1 + row_number() OVER (PARTITION BY date ORDER BY city, channel), line FROM named
