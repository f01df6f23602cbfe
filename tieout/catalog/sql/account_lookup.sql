-- Every line of one account in one period, of all runs and products.
SELECT account_number, account_description, balance AS value
FROM $ledger
JOIN $accounts USING (account_number)
WHERE period = $report_date AND account_number = account
