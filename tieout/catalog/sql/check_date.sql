-- Whether date_text is a real day, exactly as written.
SELECT
    period,
    if(period IS NULL, 'FAILED', 'OK') AS status,
    CASE
        WHEN coalesce(date_text, '') = '' THEN $empty_date
        WHEN NOT date_text RLIKE $date_shape THEN $bad_format
        WHEN period IS NULL THEN $bad_date
    END AS reason
FROM (SELECT $exact_date AS period)
