-- uses: scoped_zone_marts
SELECT * EXCLUDE (scope) FROM scoped_zone_marts WHERE scope = 'all'
