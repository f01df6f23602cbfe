-- One row with the outcome of the call, and the rows of whichever report its arguments ask for.
SELECT
    'call' AS row_type,
    checked.*,
    NULL AS portfolio_number,
    NULL AS portfolio_description,
    NULL AS major_product,
    NULL AS currency,
    NULL AS financial_field,
    NULL AS ledger_total,
    NULL AS position_total,
    NULL AS difference,
    NULL AS account_number,
    NULL AS account_description,
    NULL AS value
FROM $check_call AS checked
UNION ALL
SELECT
    'answer', 'portfolio', $report_date, NULL, 'OK', NULL,
    portfolio_number, portfolio_description, major_product, currency,
    NULL, ledger_total, position_total, difference,
    NULL, NULL, NULL
FROM $portfolio_reconciliation
WHERE portfolio IS NULL
UNION ALL
SELECT
    'answer', 'field', $report_date, NULL, 'OK', NULL,
    NULL, NULL, NULL, NULL,
    financial_field, ledger_total, position_total, difference,
    NULL, NULL, NULL
FROM $field_reconciliation
WHERE portfolio IS NOT NULL AND field IS NULL
UNION ALL
SELECT
    'answer', 'account', $report_date, NULL, 'OK', NULL,
    NULL, NULL, NULL, NULL,
    NULL, NULL, NULL, NULL,
    account_number, account_description, value
FROM $account_detail
