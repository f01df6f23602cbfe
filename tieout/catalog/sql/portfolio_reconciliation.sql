-- Gross ledger against gross holdings for every portfolio, in the period's latest run.
WITH lines AS (
    SELECT * FROM $latest_lines WHERE period = $report_date
),
lots AS (
    SELECT *
    FROM $positions
    LEFT SEMI JOIN $portfolios USING (portfolio_number)
    WHERE position_date = $report_date
)
SELECT * FROM $summary_rows
ORDER BY portfolio_number NULLS LAST, major_product, currency
