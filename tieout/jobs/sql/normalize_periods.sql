-- The repairing date check of every drill-down request.
SELECT
    request_id,
    date_text,
    CASE WHEN reason IS NULL THEN adjusted END AS period,
    if(reason IS NULL, 'OK', 'FAILED') AS status,
    reason
FROM (
    SELECT
        *,
        CASE
            WHEN date_text[9:10] >= '28' THEN last_day(try_cast(date_text[1:8] || '01' AS DATE))
            ELSE try_cast(date_text AS DATE)
        END AS adjusted,
        CASE
            WHEN coalesce(date_text, '') = '' THEN 'Input date is NULL or empty'
            WHEN NOT regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN 'Invalid date format, expected YYYY-MM-DD'
            WHEN try_cast(date_text[6:7] AS INT) NOT BETWEEN 1 AND 12 THEN 'Invalid month value'
            WHEN date_text[1:4] = '0000' THEN 'Invalid date: year 0 is out of range'
            WHEN date_text[9:10] = '00' THEN 'Invalid date: day is out of range for month'
            WHEN adjusted > DATE '2024-06-29'
                THEN 'Date ' || adjusted || ' is later than allowed maximum (MAX_DATE)'
        END AS reason
    FROM requests
)
