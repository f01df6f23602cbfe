-- The field comparison of one portfolio and period; all zeros if the map doesn't list it.
WITH field_questions AS (
    SELECT period, 'PF0000001' AS portfolio_number
    FROM $latest_runs
    WHERE period = DATE '2024-02-29'
)
SELECT * EXCLUDE (period, portfolio_number) FROM $field_answers
