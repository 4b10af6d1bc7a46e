-- uses: social_events
SELECT * FROM social_events WHERE date BETWEEN DATE '2022-05-02' AND DATE '2022-05-31'
