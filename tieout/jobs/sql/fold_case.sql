-- Every line of a known account with its field in lower case.
SELECT *, lower(financial_field) AS label FROM $with_accounts
