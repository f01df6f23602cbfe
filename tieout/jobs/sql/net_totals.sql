-- Each product's signed total in every run.
SELECT period, run_id, major_product, sum(balance) AS balance FROM ledger GROUP BY ALL
