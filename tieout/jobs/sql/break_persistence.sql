-- The rows of break_persistence_forecast without the model's probability.
SELECT
    period,
    portfolio_number,
    label AS financial_field,
    size AS break_size,
    CASE WHEN next_period IS NOT NULL THEN next_period IS NOT DISTINCT FROM
        lead(period) OVER (PARTITION BY portfolio_number, label ORDER BY period)
    END AS persisted,
    CASE
        WHEN next_period IS NULL THEN 'open'
        WHEN close_no + 3 >= (SELECT count(*) FROM $closes) THEN 'test'
        ELSE 'train'
    END AS data_split
FROM $break_series
