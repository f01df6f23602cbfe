-- The latest-run lines behind every break.
SELECT
    period,
    portfolio_number,
    financial_field,
    difference,
    major_product,
    account_number,
    account_description,
    balance AS value
FROM $field_breaks
JOIN $latest_enriched_ledger USING (period, portfolio_number, financial_field)
