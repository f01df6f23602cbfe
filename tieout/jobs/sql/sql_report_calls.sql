-- The outcome of the worked example's call for all portfolios, and the summary that answers it.
WITH requests (request_id, date_text) AS (VALUES (1, '2024-02-29'))
SELECT
    'call' AS row_type,
    'portfolio' AS drill_level,
    * EXCLUDE (request_id),
    NULL AS financial_field,
    NULL AS account_number,
    NULL AS account_description,
    NULL AS value
FROM $resolve_runs
UNION ALL BY NAME
SELECT
    'answer' AS row_type, 'portfolio' AS drill_level, DATE '2024-02-29' AS period, 'OK' AS status, *
FROM $portfolio_reconciliation
