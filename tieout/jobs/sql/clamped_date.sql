-- Each request's date, with an overflowing day pulled back to its month's end.
SELECT
    request_id,
    date_text,
    CASE WHEN is_shaped AND date_text[1:4] <> '0000' AND date_text[9:10] <> '00' THEN coalesce(
        try_cast(date_text AS DATE), last_day(try_cast(date_text[1:8] || '01' AS DATE))
    ) END AS clamped
FROM $has_date_shape
