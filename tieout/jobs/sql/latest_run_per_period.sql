-- The lines of every period's latest run.
SELECT ledger.* FROM ledger JOIN $latest_runs USING (period, run_id)
