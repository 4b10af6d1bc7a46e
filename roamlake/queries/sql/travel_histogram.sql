-- uses: visits
SELECT travel_count, count(*) AS users, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY travel_count) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT count(*) AS travel_count FROM visits GROUP BY user_id) GROUP BY travel_count
