-- One portfolio's signed balance in the period's latest run.
SELECT /*+ BROADCAST(latest) */
    portfolio_number, portfolio_description, sum(balance)::DECIMAL(38, 4) AS total_balance
FROM $own_lines
JOIN $latest_runs AS latest USING (period, run_id)
WHERE period = $report_date
GROUP BY ALL
