-- uses: run_suggestions
SELECT user_left, user_right,
       CASE WHEN a.run_date IS NULL THEN 'added' WHEN b.run_date IS NULL THEN 'removed'
            WHEN a.zone_id IS DISTINCT FROM b.zone_id THEN 'rezoned' END AS change,
       a.zone_id AS old_zone_id, b.zone_id AS new_zone_id
FROM (SELECT * FROM run_suggestions WHERE run_date = DATE '2022-05-24') a
FULL JOIN (SELECT * FROM run_suggestions WHERE run_date = DATE '2022-05-31') b USING (user_left, user_right)
WHERE change IS NOT NULL
