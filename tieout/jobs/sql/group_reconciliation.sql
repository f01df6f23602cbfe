-- The reconciled fields compared per period and group of linked portfolios.
WITH members AS $reconciliation_groups,
booked AS (
    SELECT period, group_key, financial_field AS field, sum(balance) AS net
    FROM $latest_run_per_period
    JOIN (SELECT DISTINCT account_number, financial_field FROM accounts) USING (account_number)
    JOIN (
        SELECT DISTINCT major_product, group_key
        FROM portfolios
        JOIN members USING (portfolio_number)
    ) USING (major_product)
    GROUP BY ALL
),
held AS (
    SELECT period, group_key, field, sum(value) AS worth
    FROM $lot_field_values
    JOIN members USING (portfolio_number)
    GROUP BY ALL
)
SELECT
    period,
    group_key,
    field AS financial_field,
    round(coalesce(net, 0), 2) AS ledger_total,
    round(coalesce(worth, 0), 2) AS position_total,
    round(abs(coalesce(net, 0)) - abs(coalesce(worth, 0)), 2) AS difference
FROM (SELECT DISTINCT period, group_key, field FROM $latest_runs, members, $reconciled_fields)
LEFT JOIN booked USING (period, group_key, field)
LEFT JOIN held USING (period, group_key, field)
