-- uses: scoped_events
WITH flagged AS (
    SELECT *,
           zone_id IS DISTINCT FROM lag(zone_id) OVER (PARTITION BY scope, user_id ORDER BY event_ts, event_id) AS moved
    FROM scoped_events WHERE event_type = 'message' AND message_id IS NOT NULL
), numbered AS (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY scope, user_id ORDER BY event_ts, event_id)::BIGINT AS visit_no
    FROM flagged
), stays AS (
    SELECT scope, user_id, visit_no, zone_id, zone_name, timezone, min(event_ts) AS start_ts, count(*) AS messages,
           coalesce(lead(min(event_ts)) OVER (PARTITION BY scope, user_id ORDER BY visit_no), max(event_ts)) AS end_ts
    FROM numbered GROUP BY scope, user_id, visit_no, zone_id, zone_name, timezone
)
SELECT *, (end_ts::DATE - start_ts::DATE)::INTEGER AS stay_days FROM stays
