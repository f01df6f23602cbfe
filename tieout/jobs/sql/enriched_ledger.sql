-- Every ledger line with each of its account and portfolio rows.
SELECT * FROM ledger JOIN accounts USING (account_number) JOIN portfolios USING (major_product)
