-- The summary of all portfolios for the latest run of every period.
WITH summary_lines AS $latest_enriched_ledger,
summary_lots AS (
    SELECT * FROM $live_positions SEMI JOIN portfolios USING (portfolio_number)
)
SELECT * FROM $latest_runs JOIN $summary_rows USING (period)
