-- The labelled lines of one portfolio and field.
SELECT * FROM $enriched_ledger
WHERE portfolio_number = 'PF0000001' AND financial_field = 'Book Value'
