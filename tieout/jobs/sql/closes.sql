-- The month ends that have a run, in sequence.
SELECT
    period,
    row_number() OVER (ORDER BY period) AS close_no,
    lag(period) OVER (ORDER BY period) AS previous_period,
    lead(period) OVER (ORDER BY period) AS next_period
FROM $latest_runs
WHERE period = last_day(period)
