-- The rows of the field history that don't tie.
SELECT * FROM $field_reconciliation_history WHERE difference <> 0
