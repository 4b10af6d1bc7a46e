-- uses: flat_log, social_events
WITH calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM geo_events)
SELECT c.date, coalesce(sum(copies), 0)::BIGINT AS raw_rows, coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
       count(e.event_id) AS events, count(e.event_id) - count(e.lat) AS unlocated,
       count(*) FILTER (e.event_ts::DATE < c.date) AS late, count(*) FILTER (e.event_ts::DATE > c.date) AS early,
       max(c.date - e.event_ts::DATE)::INTEGER AS max_delay_days
FROM calendar c LEFT JOIN flat_log f USING (date) LEFT JOIN social_events e USING (event_id)
GROUP BY c.date
