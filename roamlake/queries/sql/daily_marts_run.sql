-- uses: control_totals
SELECT mart, run_date, 30 AS depth, row_count, control_total FROM control_totals WHERE run_date = DATE '2022-05-31'
