-- The latest run of each period that has one. The calendar bounds it, so it is safe to broadcast.
SELECT period, max(run_id) AS run_id
FROM $ledger
GROUP BY period
HAVING count(run_id) > 0
