-- The field comparison for every field-level request.
WITH field_questions AS (
    SELECT request_id, period, portfolio_number
    FROM $accepted_requests
    WHERE portfolio_number IS NOT NULL AND financial_field IS NULL
)
SELECT * FROM $field_answers
