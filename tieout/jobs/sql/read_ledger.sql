-- The ledger, unchanged.
SELECT * FROM ledger
