-- Equal and opposite lines of one run, account and product.
WITH pairs AS (
    SELECT period, run_id, account_number, major_product, balance AS amount
    FROM ledger
    WHERE balance > 0
    INTERSECT ALL
    SELECT period, run_id, account_number, major_product, -balance FROM ledger
)
SELECT *, count(*) AS pair_count, 2 * sum(amount) AS gross_added FROM pairs GROUP BY ALL
