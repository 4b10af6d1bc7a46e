-- uses: run_suggestions
WITH offers AS (
    SELECT unnest([user_left, user_right]) AS user_id, unnest([user_right, user_left]) AS suggested_id, *
    FROM run_suggestions WHERE run_date = DATE '2022-05-31'
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY shared_channels DESC, distance_km, suggested_id)::INTEGER
           AS suggestion_rank,
       suggested_id, shared_channels, distance_km
FROM offers QUALIFY suggestion_rank <= 10
