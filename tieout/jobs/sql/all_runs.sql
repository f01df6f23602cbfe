-- Every run of every period.
SELECT DISTINCT period, run_id FROM ledger WHERE period IS NOT NULL AND run_id IS NOT NULL
