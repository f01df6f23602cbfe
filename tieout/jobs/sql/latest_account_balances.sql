-- The classified lines of every period's latest run.
SELECT account_number, account_description, balance AS value, period, run_id
FROM $latest_run_per_period
JOIN accounts USING (account_number)
WHERE financial_field IS NOT NULL
