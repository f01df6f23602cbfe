-- The labelled lines once the whole ledger has arrived.
SELECT
    period,
    run_id,
    account_number,
    account_description,
    financial_field,
    major_product,
    portfolio_number,
    portfolio_description,
    balance
FROM $enriched_ledger
