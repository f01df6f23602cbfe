-- The stock of open breaks from close to close.
WITH series AS $break_series
SELECT
    period,
    label AS financial_field,
    count(was) AS opening_count,
    count(*) FILTER (was IS NULL) AS new_count,
    count(*) FILTER (size IS NULL) AS cleared_count,
    count(size) AS closing_count,
    coalesce(sum(was), 0) AS opening_size,
    coalesce(sum(size) FILTER (was IS NULL), 0) AS new_size,
    coalesce(sum(was) FILTER (size IS NULL), 0) AS cleared_size,
    coalesce(sum(size - was), 0) AS carried_change,
    coalesce(sum(size), 0) AS closing_size
FROM series
FULL JOIN (
    SELECT next_period AS period, portfolio_number, label, size AS was
    FROM series
    WHERE next_period IS NOT NULL
) USING (period, portfolio_number, label)
GROUP BY ALL
