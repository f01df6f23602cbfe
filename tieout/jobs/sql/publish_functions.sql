-- The control totals of the six table functions for the year end.
WITH field_questions AS (
    SELECT period, 'PF0000001' AS portfolio_number FROM $latest_runs
),
answers (report_name, period, amount) AS (
    SELECT 'account_detail', period, balance::DECIMAL(38, 4)
    FROM $latest_enriched_ledger
    WHERE portfolio_number = 'PF0000001' AND financial_field = 'Accrued Interest - Asset'
    UNION ALL
    SELECT 'field_reconciliation', period, difference::DECIMAL(38, 4)
    FROM $field_answers
    UNION ALL
    SELECT 'portfolio_reconciliation', period, difference::DECIMAL(38, 4)
    FROM $portfolio_reconciliation_history
    UNION ALL
    SELECT 'account_lookup', period, balance
    FROM ledger
    JOIN accounts USING (account_number)
    WHERE account_number = '0011000010'
    UNION ALL
    SELECT 'portfolio_balance', period, sum(balance)
    FROM $latest_run_per_period
    JOIN portfolios USING (major_product)
    WHERE portfolio_number = 'PF0000001'
    GROUP BY period, portfolio_description
    UNION ALL
    SELECT 'portfolio_totals', period, sum(balance)
    FROM ledger
    JOIN portfolios USING (major_product)
    GROUP BY period, portfolio_number, portfolio_description
)
SELECT report_name, count(period) AS row_count, coalesce(sum(amount), 0) AS amount_total
FROM unnest([
    'account_detail',
    'field_reconciliation',
    'portfolio_reconciliation',
    'account_lookup',
    'portfolio_balance',
    'portfolio_totals'
]) AS reports (report_name)
LEFT JOIN (FROM answers WHERE period = DATE '2023-12-31') USING (report_name)
GROUP BY ALL
