-- Every ledger line with its balance in cents.
SELECT *, round(coalesce(balance, 0)::DECIMAL(38, 4), 2) AS rounded FROM ledger
