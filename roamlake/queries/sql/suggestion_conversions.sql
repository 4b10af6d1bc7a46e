-- uses: run_suggestions, letters
SELECT user_left, user_right, zone_id, shared_channels, EXISTS (
    SELECT 1 FROM letters l
    WHERE l.user_left = s.user_left AND l.user_right = s.user_right
      AND date BETWEEN DATE '2022-06-01' AND DATE '2022-06-30'
) AS wrote
FROM run_suggestions s WHERE run_date = DATE '2022-05-31'
