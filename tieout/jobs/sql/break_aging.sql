-- The unbroken stretches of closes over which a series stayed in break.
SELECT
    portfolio_number,
    label AS financial_field,
    min(period) AS first_period,
    max(period) AS last_period,
    count(*)::INT AS close_count,
    max(size) AS peak_size,
    last(size ORDER BY period) AS last_size,
    bool_or(next_period IS NULL) AS is_open
FROM (
    SELECT
        *,
        close_no - count(*) OVER (PARTITION BY portfolio_number, label ORDER BY period) AS stretch
    FROM $break_series
)
GROUP BY portfolio_number, label, stretch
