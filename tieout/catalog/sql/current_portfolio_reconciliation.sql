-- Today's summary of all portfolios, over all runs and with padded holdings keys admitted.
WITH lines AS (
    SELECT * FROM $ledger WHERE period = $today
),
lots AS (
    SELECT * FROM $positions WHERE position_date = $today
)
SELECT * FROM $summary_rows
ORDER BY portfolio_number NULLS LAST, major_product, currency
