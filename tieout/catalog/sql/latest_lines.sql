-- The lines of every period's latest run. A filter on period reaches both scans.
SELECT /*+ BROADCAST(latest) */ period, run_id, account_number, major_product, balance
FROM $ledger
JOIN $latest_runs AS latest USING (period, run_id)
