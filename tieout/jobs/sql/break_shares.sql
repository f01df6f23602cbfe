-- The rows of break_pattern_clusters without the cluster.
SELECT
    portfolio_number,
    count(*) FILTER (label = 'book value') / periods AS book_share,
    count(*) FILTER (label = 'accrued interest - income') / periods AS accrued_income_share,
    count(*) FILTER (label = 'accrued interest - asset') / periods AS accrued_asset_share,
    count(*) FILTER (label = 'unrealized gain/loss - income') / periods AS unrealized_income_share,
    count(*) FILTER (label = 'unrealized gain/loss - asset') / periods AS unrealized_asset_share
FROM (SELECT DISTINCT portfolio_number, period, lower(financial_field) AS label FROM $field_breaks),
    (SELECT count(DISTINCT period) AS periods FROM $field_reconciliation_history)
WHERE label IN (SELECT label FROM $reconciled_fields)
GROUP BY portfolio_number, periods
