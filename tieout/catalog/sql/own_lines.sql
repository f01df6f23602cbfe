-- The lines, of all runs, of one portfolio's products in one period.
-- A published report cannot measure the map, so the lines are first narrowed by which of a million
-- hash slots the products take. That is safe to broadcast, and leaves next to nothing to shuffle.
SELECT period, run_id, account_number, balance, portfolio_number, portfolio_description
FROM (
    SELECT /*+ BROADCAST(taken) */ *
    FROM $ledger
    LEFT SEMI JOIN (
        SELECT DISTINCT pmod(hash(major_product), 1000000) AS slot
        FROM $portfolios
        WHERE portfolio_number = portfolio
    ) AS taken ON pmod(hash(major_product), 1000000) = slot
    WHERE period = $report_date
)
JOIN $portfolios USING (major_product)
WHERE portfolio_number = portfolio
