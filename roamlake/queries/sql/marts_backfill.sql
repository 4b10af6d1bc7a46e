-- uses: control_totals
SELECT * FROM control_totals WHERE run_date <= DATE '2022-05-18'
