-- uses: zone_names
WITH fields AS (
    SELECT line_id, [trim(field, ' ') FOR field IN string_split(line, ';')] AS f FROM place_lines
), typed AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS place_id, f[2] AS place_name,
           try_cast(replace(f[3], ',', '.') AS DOUBLE) AS place_lat,
           try_cast(replace(f[4], ',', '.') AS DOUBLE) AS place_lon,
           CASE WHEN f[5] IN (SELECT name FROM zone_names) THEN f[5] END AS timezone
    FROM fields
    WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}') AND f[2] <> ''
      AND regexp_full_match(f[3], '[+-]?[0-9]+([.,][0-9]+)?') AND regexp_full_match(f[4], '[+-]?[0-9]+([.,][0-9]+)?')
)
SELECT * EXCLUDE (line_id) FROM typed WHERE abs(place_lat) <= 90 AND abs(place_lon) <= 180
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY line_id) = 1
