-- However the deliveries are cut, the current ledger ends up as each period's highest run.
SELECT * FROM $latest_run_per_period
