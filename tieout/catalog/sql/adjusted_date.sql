-- The day that date_text means, its month's last days and any beyond them meaning the month end.
CASE
    WHEN NOT date_text RLIKE $date_shape OR startswith(date_text, '0000') THEN NULL
    WHEN try_cast(substring(date_text, 9) AS INT) >= $first_month_end_day
        THEN last_day(try_cast(substring(date_text, 1, 7) AS DATE))
    ELSE try_cast(date_text AS DATE)
END
