-- The field comparison of every listed portfolio in the latest run of every period.
SELECT * EXCLUDE (run_id) FROM $field_rows_by_run SEMI JOIN $latest_runs USING (period, run_id)
