-- uses: zoned_events
SELECT user_id, basis, event_id, event_ts AS registered_ts, zone_id,
       date_trunc('week', event_ts)::DATE AS week, date_trunc('month', event_ts)::DATE AS month
FROM zoned_events JOIN (VALUES ('message'), ('any')) bases(basis) ON basis IN ('any', event_type)
QUALIFY row_number() OVER (PARTITION BY user_id, basis ORDER BY event_ts, event_id) = 1
