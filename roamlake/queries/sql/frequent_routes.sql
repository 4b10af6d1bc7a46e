-- uses: visits
WITH trails AS (
    SELECT user_id, list(zone_id ORDER BY visit_no) AS zones, unnest([3, 4, 5]) AS stops FROM visits GROUP BY user_id
), starts AS (SELECT *, unnest(generate_series(1, len(zones) - stops + 1)) AS start FROM trails)
SELECT array_to_string(zones[start:start + stops - 1], '>') AS route, stops, count(DISTINCT user_id) AS travellers,
       count(*) AS occurrences
FROM starts GROUP BY 1, 2 HAVING travellers >= 2
