-- One row with the outcome of the call, and every portfolio's total.
SELECT
    'call' AS row_type,
    checked.*,
    NULL AS portfolio_number,
    NULL AS portfolio_description,
    NULL AS total_value
FROM $check_date AS checked
UNION ALL
SELECT 'answer', $report_date, 'OK', NULL, answer.* FROM $portfolio_totals AS answer
