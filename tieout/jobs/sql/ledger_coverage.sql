-- Every ledger line under the first disposition that applies to it.
SELECT
    period,
    CASE
        WHEN period IS NULL OR ledger.run_id IS NULL THEN 'no_period_or_run'
        WHEN ledger.run_id < latest.run_id THEN 'superseded'
        WHEN (account_number IN (SELECT account_number FROM accounts)) IS NOT TRUE
            THEN 'unknown_account'
        WHEN (major_product IN (SELECT major_product FROM portfolios)) IS NOT TRUE
            THEN 'unknown_product'
        WHEN account_number IN (
            SELECT account_number FROM accounts JOIN $reconciled_fields ON field = financial_field
        ) THEN 'reconciled'
        WHEN account_number IN (
            SELECT account_number FROM accounts WHERE financial_field NOT IN $excluded_fields
        ) THEN 'other_field'
        WHEN account_number IN (
            SELECT account_number FROM accounts WHERE financial_field IN $excluded_fields
        ) THEN 'excluded_field'
        ELSE 'no_field'
    END AS disposition,
    count(*) AS line_count,
    coalesce(sum(balance), 0) AS net_balance,
    coalesce(sum(abs(balance)), 0) AS gross_balance
FROM ledger
LEFT JOIN $latest_runs AS latest USING (period)
GROUP BY 1, 2
