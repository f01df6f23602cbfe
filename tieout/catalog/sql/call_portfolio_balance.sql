-- One row with the outcome of the call, and the portfolio's balance.
SELECT
    'call' AS row_type,
    checked.*,
    NULL AS portfolio_number,
    NULL AS portfolio_description,
    NULL AS total_balance
FROM $check_period AS checked
UNION ALL
SELECT 'answer', $report_date, NULL, 'OK', NULL, answer.* FROM $portfolio_balance AS answer
