-- Each account and product's balance at a close against the close before it.
WITH totals AS (
    SELECT period, next_period, [account_number, major_product] AS key, sum(balance) AS total
    FROM $latest_run_per_period
    JOIN $closes USING (period)
    GROUP BY ALL
)
SELECT
    period,
    previous_period,
    key[1] AS account_number,
    key[2] AS major_product,
    coalesce(was, 0) AS opening_balance,
    coalesce(total, 0) AS closing_balance,
    closing_balance - opening_balance AS movement,
    year(period) <> year(previous_period) AS crosses_year
FROM totals
FULL JOIN (SELECT next_period AS period, key, total AS was FROM totals) USING (period, key)
JOIN $closes USING (period)
WHERE previous_period IS NOT NULL
