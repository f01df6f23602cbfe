-- Every drill-down request with the latest run of its period.
SELECT
    request_id,
    period,
    run_id,
    if(run_id IS NULL, 'FAILED', 'OK') AS status,
    CASE
        WHEN run_id IS NULL THEN coalesce(reason, 'No runid found for period ' || period)
    END AS reason
FROM $normalize_periods
LEFT JOIN $latest_runs USING (period)
