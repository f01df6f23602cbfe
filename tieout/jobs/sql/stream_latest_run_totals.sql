-- Each product's latest-run total once the whole ledger has arrived.
SELECT
    period,
    major_product,
    run_id,
    count(*) AS line_count,
    coalesce(sum(balance), 0) AS total_balance
FROM $latest_run_per_period
GROUP BY ALL
