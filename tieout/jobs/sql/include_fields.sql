-- The lines in a reconciled field.
SELECT * FROM $with_accounts WHERE financial_field IN (SELECT field FROM $reconciled_fields)
