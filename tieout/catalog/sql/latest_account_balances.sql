-- The lines of every period's latest run whose account has a financial field.
SELECT account_number, account_description, balance AS value, period, run_id
FROM $latest_lines
JOIN $accounts USING (account_number)
WHERE financial_field IS NOT NULL
