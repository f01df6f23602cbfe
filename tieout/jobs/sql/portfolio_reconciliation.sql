-- The summary of all portfolios for one period.
SELECT * EXCLUDE (period, run_id)
FROM $portfolio_reconciliation_history
WHERE period = DATE '2024-02-29'
