-- The lines of known accounts in the layout of the detail reports.
SELECT account_number, account_description, balance AS value FROM $with_accounts
