-- The drill level of every request.
SELECT
    request_id,
    CASE
        WHEN portfolio_number IS NULL THEN 'portfolio'
        WHEN financial_field IS NULL THEN 'field'
        ELSE 'account'
    END AS drill_level,
    portfolio_number,
    CASE WHEN drill_level = 'account' THEN financial_field END AS financial_field
FROM requests
