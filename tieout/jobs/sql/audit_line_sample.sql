-- For each of 100 draws, the first line whose running total reaches the draw's share.
WITH laid_out AS (
    SELECT
        *,
        sum(abs(balance)) OVER (
            PARTITION BY period
            ORDER BY major_product NULLS LAST, account_number NULLS LAST, balance
            ROWS UNBOUNDED PRECEDING
        ) AS reach
    FROM $latest_run_per_period
    WHERE balance <> 0
),
draws AS (
    SELECT period, draw_no::INT AS draw_no, (2 * draw_no::INT - 1) * gross AS mark
    FROM (SELECT period, max(reach) AS gross FROM laid_out GROUP BY period),
        generate_series(1, 100) AS numbers (draw_no)
)
SELECT draws.period, draw_no, run_id, major_product, account_number, balance
FROM draws
ASOF JOIN laid_out ON draws.period = laid_out.period AND mark <= 200 * reach
