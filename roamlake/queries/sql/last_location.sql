-- uses: located_acts
SELECT * EXCLUDE (date) FROM located_acts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY act_ts DESC, event_id DESC) = 1
