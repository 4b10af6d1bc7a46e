-- uses: zoned_events, run_dates
-- The zoned events as each run sees them: all dates, or the window that ends with a run date.
SELECT 'all' AS scope, * FROM zoned_events
UNION ALL
SELECT run_date::VARCHAR, e.* FROM zoned_events e JOIN run_dates ON date BETWEEN run_date - 29 AND run_date
