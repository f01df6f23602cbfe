-- The real day that date_text spells as YYYY-MM-DD, else null.
CASE
    WHEN date_text RLIKE $date_shape AND NOT startswith(date_text, '0000')
        THEN try_cast(date_text AS DATE)
END
