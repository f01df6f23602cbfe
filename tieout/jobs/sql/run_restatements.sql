-- The totals that differ between each run and the one before it.
WITH totals AS (
    SELECT
        period,
        run_id,
        [account_number, major_product] AS key,
        coalesce(sum(balance), 0) AS total
    FROM ledger
    WHERE period IS NOT NULL AND run_id IS NOT NULL
    GROUP BY ALL
),
reloads AS (
    SELECT period, run_id, lag(run_id) OVER (PARTITION BY period ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT period, run_id FROM totals)
    QUALIFY previous_run_id IS NOT NULL
),
earlier AS (
    SELECT reloads.*, key, total AS old_balance
    FROM reloads
    JOIN totals ON totals.period = reloads.period AND totals.run_id = previous_run_id
),
later AS (
    SELECT reloads.*, key, total AS new_balance FROM reloads JOIN totals USING (period, run_id)
)
SELECT
    period,
    run_id,
    previous_run_id,
    key[1] AS account_number,
    key[2] AS major_product,
    CASE
        WHEN old_balance IS NULL THEN 'added'
        WHEN new_balance IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    old_balance,
    new_balance,
    coalesce(new_balance, 0) - coalesce(old_balance, 0) AS balance_change
FROM earlier
FULL JOIN later USING (period, run_id, previous_run_id, key)
WHERE old_balance IS DISTINCT FROM new_balance
