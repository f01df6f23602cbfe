-- The level at which a drill-down call is answered, and whether it can be.
SELECT
    CASE
        WHEN portfolio IS NULL THEN 'portfolio'
        WHEN field IS NULL THEN 'field'
        ELSE 'account'
    END AS drill_level,
    checked.*
FROM $check_period AS checked
