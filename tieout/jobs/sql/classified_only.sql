-- The lines that have a field.
SELECT * FROM $with_accounts WHERE financial_field IS NOT NULL
