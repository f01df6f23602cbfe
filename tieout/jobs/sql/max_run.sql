-- One period's highest run.
SELECT max(run_id) AS run_id FROM $for_period
