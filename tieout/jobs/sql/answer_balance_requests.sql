-- The signed latest-run balance for every request that names a portfolio.
SELECT request_id, period, portfolio_number, portfolio_description, total_balance
FROM $accepted_requests
JOIN (
    SELECT period, portfolio_number, portfolio_description, sum(balance) AS total_balance
    FROM $latest_run_per_period
    JOIN portfolios USING (major_product)
    GROUP BY ALL
) USING (period, portfolio_number)
