-- Every portfolio's signed total over all runs. Products are totalled before the map is joined.
SELECT portfolio_number, portfolio_description, sum(net)::DECIMAL(38, 4) AS total_value
FROM (
    SELECT major_product, sum(balance) AS net
    FROM $ledger
    WHERE period = $report_date
    GROUP BY period, major_product
)
JOIN $portfolios USING (major_product)
GROUP BY ALL
