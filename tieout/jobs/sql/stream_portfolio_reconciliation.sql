-- Once both streams have arrived, the stored comparison is the summary history.
SELECT * FROM $portfolio_reconciliation_history
