-- uses: scoped_user_marts
SELECT * EXCLUDE (scope) FROM scoped_user_marts WHERE scope = '2022-05-31'
