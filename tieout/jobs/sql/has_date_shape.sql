-- Whether each request's date text looks like a date.
SELECT
    request_id,
    date_text,
    regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS is_shaped
FROM requests
