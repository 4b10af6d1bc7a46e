-- uses: zone_names
WITH fields AS (
    SELECT edition, trim(id, ' ') AS id, trim(city, ' ') AS city, trim(lat, ' ') AS lat, trim(lng, ' ') AS lng,
           trim(timezone, ' ') AS zone
    FROM (SELECT 'current' AS edition, * FROM geo_cities UNION ALL SELECT 'revised', * FROM geo_cities_revised)
), typed AS (
    SELECT edition, try_cast(id AS BIGINT) AS city_id, city AS city_name,
           try_cast(replace(lat, ',', '.') AS DOUBLE) AS city_lat,
           try_cast(replace(lng, ',', '.') AS DOUBLE) AS city_lon,
           CASE WHEN zone IN (SELECT name FROM zone_names) THEN zone END AS timezone
    FROM fields
    WHERE regexp_full_match(id, '[0-9]{1,18}') AND city <> ''
      AND regexp_full_match(lat, '[+-]?[0-9]+([.,][0-9]+)?') AND regexp_full_match(lng, '[+-]?[0-9]+([.,][0-9]+)?')
)
SELECT * FROM typed WHERE abs(city_lat) <= 90 AND abs(city_lon) <= 180
QUALIFY row_number() OVER (
    PARTITION BY edition, city_id ORDER BY city_name, city_lat, city_lon, timezone NULLS LAST
) = 1
