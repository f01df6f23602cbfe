-- The field history before and after the pending corrections, where it differs.
WITH corrected AS $apply_position_corrections
SELECT
    period,
    portfolio_number,
    financial_field,
    earlier.difference AS difference_before,
    later.difference AS difference_after,
    CASE
        WHEN difference_after = 0 THEN 'cleared'
        WHEN difference_before = 0 THEN 'opened'
        ELSE 'changed'
    END AS effect
FROM $field_reconciliation_history AS earlier
JOIN (WITH positions AS (FROM corrected) FROM $field_reconciliation_history) AS later
    USING (period, portfolio_number, financial_field)
WHERE difference_before <> difference_after
