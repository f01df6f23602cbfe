-- One account's lines in one period, of all runs.
SELECT account_number, account_description, balance AS value
FROM ledger
JOIN accounts USING (account_number)
WHERE period = DATE '2024-02-29' AND account_number = '0011000010'
