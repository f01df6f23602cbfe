-- The period that date_text means, or null if it means none or lies in the future.
CASE WHEN $adjusted_date <= $today THEN $adjusted_date END
