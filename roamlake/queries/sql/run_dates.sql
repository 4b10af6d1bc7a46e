-- The daily runs that other definitions look at, each of depth 30.
SELECT unnest(['2022-03-15', '2022-04-03', '2022-05-17', '2022-05-18', '2022-05-24', '2022-05-31'])::DATE AS run_date
