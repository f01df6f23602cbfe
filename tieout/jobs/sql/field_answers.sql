-- The field comparison for each row of the caller's "field_questions".
SELECT * FROM field_questions JOIN $field_reconciliation_history USING (period, portfolio_number)
UNION ALL
SELECT unlisted.*, label, 0, 0, 0
FROM (FROM field_questions ANTI JOIN portfolios USING (portfolio_number)) AS unlisted,
    $reconciled_fields
