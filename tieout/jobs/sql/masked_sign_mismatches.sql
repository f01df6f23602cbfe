-- Tied rows whose sign relation is in the minority for their field.
SELECT * EXCLUDE (difference)
FROM (
    SELECT *, if(sign(ledger_total) = sign(position_total), 'same', 'opposite') AS sign_relation
    FROM $field_reconciliation_history
    WHERE difference = 0 AND ledger_total <> 0 AND position_total <> 0
)
QUALIFY 2 * count(*) OVER (PARTITION BY lower(financial_field), sign_relation)
    < count(*) OVER (PARTITION BY lower(financial_field))
