-- One day's labelled lines of all runs.
SELECT
    account_number,
    account_description,
    balance AS value,
    portfolio_number,
    portfolio_description
FROM $enriched_ledger
WHERE period = DATE '2024-02-29'
