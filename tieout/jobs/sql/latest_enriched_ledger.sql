-- The labelled lines of every period's latest run.
SELECT * FROM $enriched_ledger JOIN $latest_runs USING (period, run_id)
