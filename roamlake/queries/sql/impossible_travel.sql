-- uses: steps
SELECT * EXCLUDE (from_first_km), distance_km * 3600 / nullif(gap_seconds, 0) AS speed_kmh
FROM steps WHERE distance_km > 100 AND (gap_seconds = 0 OR speed_kmh > 1000)
