-- The highest run of each period that has one.
SELECT period, max(run_id) AS run_id
FROM ledger
WHERE period IS NOT NULL AND run_id IS NOT NULL
GROUP BY period
