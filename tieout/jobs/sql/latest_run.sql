-- The lines of one period's latest run.
SELECT * FROM $for_period WHERE run_id = $max_run
