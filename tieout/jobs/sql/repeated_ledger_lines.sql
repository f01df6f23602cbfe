-- Lines that occur more than once within a run.
SELECT
    period,
    run_id,
    account_number,
    major_product,
    balance,
    count(*) AS copies,
    sum(balance) - balance AS excess_balance,
    count(DISTINCT loaded_at) AS load_count
FROM ledger
GROUP BY period, run_id, account_number, major_product, balance
HAVING copies > 1
