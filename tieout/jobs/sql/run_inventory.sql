-- Every ledger load with its control totals.
SELECT
    period,
    run_id,
    count(*) AS line_count,
    count(DISTINCT account_number) AS account_count,
    count(DISTINCT major_product) AS product_count,
    coalesce(sum(balance) FILTER (balance > 0), 0) AS debit_total,
    coalesce(sum(balance) FILTER (balance < 0), 0) AS credit_total,
    count(*) - count(balance) AS null_balance_count,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    count(latest) > 0 AS is_latest
FROM ledger
LEFT JOIN (SELECT *, true AS latest FROM $latest_runs) USING (period, run_id)
GROUP BY period, run_id
