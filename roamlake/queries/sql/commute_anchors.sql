-- uses: local_events
WITH seen AS (
    SELECT user_id, local_ts::DATE AS day, floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x,
           CASE WHEN hour(local_ts) NOT BETWEEN 6 AND 21 THEN 'night'
                WHEN hour(local_ts) BETWEEN 9 AND 16 AND isodow(local_ts) <= 5 THEN 'work' END AS anchor
    FROM local_events
), totals AS (SELECT user_id, anchor, count(DISTINCT day) AS days_total FROM seen GROUP BY ALL)
SELECT user_id, anchor, cell_y, cell_x, count(DISTINCT day) AS days_seen, days_total
FROM seen JOIN totals USING (user_id, anchor) GROUP BY user_id, anchor, cell_y, cell_x, days_total
QUALIFY row_number() OVER (PARTITION BY user_id, anchor ORDER BY days_seen DESC, cell_y, cell_x) = 1
