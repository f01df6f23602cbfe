-- The control totals of the three views.
SELECT
    'latest_account_balances' AS view_name,
    count(*) AS row_count,
    coalesce(sum(value), 0) AS amount_total
FROM $latest_account_balances
UNION ALL
SELECT 'current_client_balances', count(*), coalesce(sum(value), 0)
FROM $current_client_balances
UNION ALL
SELECT 'current_portfolio_reconciliation', count(*), coalesce(sum(difference), 0)::DECIMAL(38, 4)
FROM $current_portfolio_reconciliation
