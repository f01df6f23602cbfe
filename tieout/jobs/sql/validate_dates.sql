-- The strict date check of every account request.
SELECT
    request_id,
    date_text,
    CASE WHEN reason IS NULL THEN try_cast(date_text AS DATE) END AS period,
    if(reason IS NULL, 'OK', 'FAILED') AS status,
    reason
FROM (
    SELECT
        *,
        CASE
            WHEN coalesce(date_text, '') = '' THEN 'Input date is NULL or empty'
            WHEN NOT regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN 'Invalid date format, expected YYYY-MM-DD'
            WHEN date_text LIKE '0000%' OR try_cast(date_text AS DATE) IS NULL THEN 'Invalid date'
        END AS reason
    FROM account_requests
)
