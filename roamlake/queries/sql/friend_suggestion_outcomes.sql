-- uses: suggestion_conversions
SELECT shared_channels, zone_id IS NOT NULL AS same_zone, count(*) AS pairs, count(*) FILTER (wrote) AS converted,
       converted / pairs AS conversion_rate
FROM suggestion_conversions GROUP BY 1, 2
