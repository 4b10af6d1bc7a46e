-- uses: nearest_city, events_position_fill, city_dim
SELECT e.user_id, event_id, event_ts, city_id AS zone_id, timezone,
       event_ts AT TIME ZONE 'UTC' AT TIME ZONE timezone AS local_time,
       ((epoch_us(local_time) - epoch_us(event_ts)) // 60000000)::INTEGER AS utc_offset_minutes
FROM nearest_city e LEFT JOIN events_position_fill f USING (event_id)
JOIN city_dim ON city_id = coalesce(e.zone_id, f.zone_id)
QUALIFY row_number() OVER (PARTITION BY e.user_id ORDER BY event_ts DESC, event_id DESC) = 1
