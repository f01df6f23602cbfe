-- The field history of the books with the extract loaded and the corrections applied.
WITH updated_ledger AS (
    SELECT period, run_id, account_number, major_product, balance FROM ledger
    UNION ALL
    SELECT period, run_id, account_number, major_product, balance
    FROM $load_ledger_extract
    WHERE outcome = 'loaded'
),
updated_positions AS $apply_position_corrections,
updated AS (
    WITH ledger AS (FROM updated_ledger), positions AS (FROM updated_positions)
    FROM $latest_runs JOIN $field_reconciliation_history USING (period)
)
SELECT updated.*, original.difference AS previous_difference
FROM updated
LEFT JOIN $field_reconciliation_history AS original
    USING (period, portfolio_number, financial_field)
