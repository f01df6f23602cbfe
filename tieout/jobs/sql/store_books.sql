-- The control totals of every ledger run and holdings date.
SELECT
    'ledger' AS table_name,
    period AS snapshot_date,
    run_id,
    count(*) AS row_count,
    coalesce(sum(balance), 0) AS amount_total
FROM ledger
GROUP BY period, run_id
UNION ALL
SELECT 'positions', position_date, NULL, count(*), coalesce(sum(book_value), 0)
FROM positions
GROUP BY position_date
