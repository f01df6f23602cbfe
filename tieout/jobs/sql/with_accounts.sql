-- Every ledger line with each of its account's rows.
SELECT * FROM ledger JOIN accounts USING (account_number)
