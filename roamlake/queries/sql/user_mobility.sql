-- uses: steps, zoned_events
WITH shares AS (
    SELECT s.*, zone_id,
           count(*) OVER (PARTITION BY s.user_id, zone_id) / count(*) OVER (PARTITION BY s.user_id) AS share
    FROM steps s JOIN zoned_events USING (event_id)
)
SELECT user_id, count(*) AS events, count(DISTINCT zone_id) AS zones, coalesce(sum(distance_km), 0) AS total_km,
       max(from_first_km) AS reach_km, 0 - avg(ln(share)) AS zone_entropy
FROM shares GROUP BY user_id
