-- The period that date_text means and its latest run, or the reason why there is none.
SELECT
    $repaired_date AS period,
    run_id,
    if(run_id IS NULL, 'FAILED', 'OK') AS status,
    CASE
        WHEN coalesce(date_text, '') = '' THEN $empty_date
        WHEN NOT date_text RLIKE $date_shape THEN $bad_format
        WHEN substring(date_text, 6, 2) < '01' OR substring(date_text, 6, 2) > '12' THEN $bad_month
        WHEN startswith(date_text, '0000') THEN $bad_year
        WHEN $adjusted_date IS NULL THEN $bad_day
        WHEN $adjusted_date > $today THEN format_string($future_date, string($adjusted_date))
        WHEN run_id IS NULL THEN format_string($no_run, string($adjusted_date))
    END AS reason
FROM (SELECT max(run_id) AS run_id FROM $latest_runs WHERE period = $repaired_date)
