-- uses: city_editions
SELECT city_id, city_name, city_lat, city_lon, timezone FROM city_editions WHERE edition = 'current'
