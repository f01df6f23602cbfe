-- Each portfolio's total over all runs against its latest-run balance.
SELECT
    period,
    portfolio_number,
    portfolio_description,
    count(DISTINCT ledger.run_id) AS run_count,
    coalesce(sum(balance), 0) AS all_runs_total,
    coalesce(sum(balance) FILTER (ledger.run_id = latest.run_id), 0) AS latest_total,
    all_runs_total - latest_total AS overstatement
FROM ledger
JOIN portfolios USING (major_product)
LEFT JOIN $latest_runs AS latest USING (period)
WHERE period IS NOT NULL
GROUP BY period, portfolio_number, portfolio_description
