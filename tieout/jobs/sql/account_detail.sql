-- The latest-run lines of one portfolio, period and field.
SELECT account_number, account_description, balance AS value
FROM $latest_enriched_ledger
WHERE period = DATE '2024-02-29'
    AND portfolio_number = 'PF0000001'
    AND financial_field = 'Book Value'
