-- uses: zoned_events
WITH daily AS (SELECT zone_id, event_day, count(*) AS events FROM zoned_events GROUP BY ALL),
compared AS (
    SELECT d.*, sum(b.events) AS total, 28 * sum(b.events * b.events) - total * total AS spread,
           28 * d.events - total AS excess
    FROM daily d JOIN daily b ON b.zone_id = d.zone_id AND b.event_day BETWEEN d.event_day - 28 AND d.event_day - 1
    WHERE d.event_day >= (SELECT min(event_day) + 28 FROM daily) GROUP BY d.zone_id, d.event_day, d.events
)
SELECT zone_id, event_day, events, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_sd,
       excess / sqrt(spread) AS z_score
FROM compared WHERE spread > 0 AND excess > 0 AND excess * excess > 9 * spread
