-- uses: zoned_events
WITH seen AS (
    SELECT *, day::DATE AS run_date,
           zone_id IS DISTINCT FROM lag(zone_id) OVER (PARTITION BY day, user_id ORDER BY event_ts, event_id) AS moved,
           max(event_day) OVER (PARTITION BY day, user_id) AS last_day
    FROM generate_series(TIMESTAMP '2022-03-01', TIMESTAMP '2022-06-30', INTERVAL 1 DAY) days(day)
    JOIN zoned_events ON date BETWEEN day::DATE - 29 AND day::DATE
    WHERE event_type = 'message' AND message_id IS NOT NULL
), stays AS (
    SELECT *, lead(event_day, 1, last_day) OVER (PARTITION BY run_date, user_id ORDER BY event_ts, event_id) AS end_day
    FROM seen WHERE moved
), states AS (
    SELECT user_id, run_date, last(zone_name ORDER BY event_ts, event_id) AS act_city,
           last(zone_name ORDER BY event_ts, event_id) FILTER (end_day - event_day > 27) AS home_city
    FROM stays GROUP BY user_id, run_date
), flagged AS (
    SELECT *, lag((run_date + 1, act_city, home_city)) OVER (PARTITION BY user_id ORDER BY run_date)
              IS DISTINCT FROM (run_date, act_city, home_city) AS opens
    FROM states
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY run_date) AS period FROM flagged
)
SELECT user_id, min(run_date) AS valid_from, nullif(max(run_date), DATE '2022-06-30') AS valid_to, act_city, home_city
FROM numbered GROUP BY user_id, period, act_city, home_city
