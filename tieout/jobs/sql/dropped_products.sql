-- Products that a lower run held and the latest lacks.
SELECT
    period,
    major_product,
    latest.run_id AS latest_run_id,
    seen.run_id AS last_run_id,
    line_count,
    last_balance,
    (
        SELECT count(DISTINCT portfolio_number)
        FROM portfolios
        WHERE portfolios.major_product = seen.major_product
    ) AS portfolio_count
FROM (
    SELECT
        period,
        run_id,
        major_product,
        count(*) AS line_count,
        coalesce(sum(balance), 0) AS last_balance
    FROM ledger
    WHERE major_product IS NOT NULL
    GROUP BY period, run_id, major_product
    QUALIFY run_id = max(run_id) OVER (PARTITION BY period, major_product)
) AS seen
JOIN $latest_runs AS latest USING (period)
WHERE seen.run_id < latest.run_id
