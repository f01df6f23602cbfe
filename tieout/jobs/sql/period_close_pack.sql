-- The sign-off index of one period.
WITH fields AS (
    SELECT
        period,
        portfolio_number,
        count(*) AS field_rows,
        count(*) FILTER (difference <> 0) AS break_count,
        sum(abs(difference)) AS gross_difference
    FROM $field_reconciliation_history
    GROUP BY ALL
),
summary AS (
    SELECT period, portfolio_number, count(*) AS summary_rows
    FROM $portfolio_reconciliation_history
    GROUP BY ALL
),
detail AS (
    SELECT period, portfolio_number, count(*) AS detail_rows, sum(balance) AS detail_total
    FROM $latest_enriched_ledger
    WHERE financial_field IS NOT NULL
    GROUP BY ALL
)
SELECT
    portfolio_number,
    coalesce(summary_rows, 0) AS summary_rows,
    field_rows,
    coalesce(detail_rows, 0) AS detail_rows,
    break_count,
    gross_difference,
    coalesce(detail_total, 0) AS detail_total,
    break_count = 0 AS is_tied
FROM fields
LEFT JOIN summary USING (period, portfolio_number)
LEFT JOIN detail USING (period, portfolio_number)
WHERE period = DATE '2024-02-29'
