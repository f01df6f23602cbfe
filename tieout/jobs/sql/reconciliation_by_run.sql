-- The breaks that each run would leave on its own.
SELECT
    period,
    run_id,
    count(difference) AS break_count,
    count(DISTINCT portfolio_number) AS broken_portfolios,
    coalesce(sum(abs(difference)), 0) AS gross_difference,
    break_count - lag(break_count) OVER (PARTITION BY period ORDER BY run_id) AS break_change,
    run_id = max(run_id) OVER (PARTITION BY period) AS is_latest
FROM $all_runs
LEFT JOIN (FROM $field_rows_by_run WHERE difference <> 0) USING (period, run_id)
GROUP BY period, run_id
