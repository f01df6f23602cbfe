-- One row with the outcome of the call, and the account's lines.
SELECT
    'call' AS row_type,
    checked.*,
    NULL AS account_number,
    NULL AS account_description,
    NULL AS value
FROM $check_date AS checked
UNION ALL
SELECT 'answer', $report_date, 'OK', NULL, answer.* FROM $account_lookup AS answer
