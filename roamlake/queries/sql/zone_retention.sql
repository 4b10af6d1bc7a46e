-- uses: registrations, social_events
WITH members AS (
    SELECT user_id, zone_id, week AS cohort_week, count(*) OVER (PARTITION BY zone_id, week) AS cohort_users
    FROM registrations WHERE basis = 'message'
)
SELECT zone_id, cohort_week, ((event_ts::DATE - cohort_week) // 7)::INTEGER AS weeks_since, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM members JOIN social_events USING (user_id) WHERE event_ts::DATE >= cohort_week GROUP BY 1, 2, 3, 4
