-- The control totals of the three views and the six reports, for the worked example.
SELECT view_name AS report_name, row_count, amount_total FROM $publish_views
UNION ALL
SELECT 'account_detail', count(*), coalesce(sum(value), 0) FROM $account_detail
UNION ALL
SELECT 'field_reconciliation', count(*), coalesce(sum(difference), 0)::DECIMAL(38, 4)
FROM $field_reconciliation
UNION ALL
SELECT 'portfolio_reconciliation', count(*), coalesce(sum(difference), 0)::DECIMAL(38, 4)
FROM $portfolio_reconciliation
UNION ALL
SELECT 'account_lookup', count(*), coalesce(sum(value), 0) FROM $account_lookup
UNION ALL
SELECT 'portfolio_balance', count(*), coalesce(sum(total_balance), 0) FROM $portfolio_balance
UNION ALL
SELECT 'portfolio_totals', count(*), coalesce(sum(total_value), 0) FROM $portfolio_totals
