-- Book value from month end to month end, by lots added, removed and kept.
WITH holdings AS (
    SELECT
        position_date,
        dense_rank() OVER (ORDER BY position_date) AS snapshot_no,
        lot_id,
        [portfolio_number, currency] AS key,
        coalesce(sum(book_value), 0) AS worth
    FROM $live_positions
    WHERE position_date = last_day(position_date)
    GROUP BY position_date, lot_id, portfolio_number, currency
)
SELECT
    snapshots.position_date,
    key[1] AS portfolio_number,
    key[2] AS currency,
    coalesce(sum(was), 0) AS opening_value,
    count(*) FILTER (was IS NULL) AS added_count,
    coalesce(sum(worth) FILTER (was IS NULL), 0) AS added_value,
    count(*) FILTER (worth IS NULL) AS removed_count,
    coalesce(sum(was) FILTER (worth IS NULL), 0) AS removed_value,
    coalesce(sum(worth - was), 0) AS kept_change,
    coalesce(sum(worth), 0) AS closing_value
FROM holdings
FULL JOIN (SELECT snapshot_no + 1 AS snapshot_no, lot_id, key, worth AS was FROM holdings)
    USING (snapshot_no, lot_id, key)
JOIN (SELECT DISTINCT snapshot_no, position_date FROM holdings) AS snapshots USING (snapshot_no)
WHERE snapshot_no > 1
GROUP BY ALL
