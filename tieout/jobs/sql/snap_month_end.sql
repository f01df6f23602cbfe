-- Each request's date, with day 28 or later moved to its month's end.
SELECT request_id, date_text, if(day(clamped) >= 28, last_day(clamped), clamped) AS snapped
FROM $clamped_date
