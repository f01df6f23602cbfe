-- Every ledger line with the size of its balance.
SELECT *, coalesce(abs(balance), 0) AS size FROM ledger
