-- uses: zoned_events
SELECT *, event_ts AT TIME ZONE 'UTC' AT TIME ZONE timezone AS local_ts FROM zoned_events WHERE timezone IS NOT NULL
