-- Today's lines of all runs with their account and portfolio.
SELECT
    account_number,
    account_description,
    balance AS value,
    portfolio_number,
    portfolio_description
FROM $ledger
JOIN $accounts USING (account_number)
JOIN $portfolios USING (major_product)
WHERE period = $today
