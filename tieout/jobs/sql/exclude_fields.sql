-- The lines in any field that is not excluded.
SELECT * FROM $with_accounts WHERE financial_field NOT IN $excluded_fields
