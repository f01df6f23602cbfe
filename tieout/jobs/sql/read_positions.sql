-- The lot history, unchanged.
SELECT * FROM positions
