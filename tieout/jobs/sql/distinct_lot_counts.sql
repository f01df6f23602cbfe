-- The exact counts that distinct_lot_estimates approximates.
SELECT
    span,
    date_trunc(span, position_date)::DATE AS span_start,
    count(*) AS row_count,
    count(DISTINCT lot_id) AS lot_count,
    count(DISTINCT portfolio_number) AS portfolio_count
FROM $live_positions, unnest(['month', 'quarter', 'year']) AS spans (span)
WHERE position_date IS NOT NULL
GROUP BY ALL
