-- One portfolio's signed latest-run balance.
SELECT portfolio_number, portfolio_description, sum(balance) AS total_balance
FROM $latest_run_per_period
JOIN portfolios USING (major_product)
WHERE period = DATE '2024-02-29' AND portfolio_number = 'PF0000001'
GROUP BY ALL
