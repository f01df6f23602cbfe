-- Ledger against holdings per financial field for one portfolio; no rows without a run.
-- Both sides are stacked before they meet the latest run, so that it is looked up only once.
WITH measures AS (
    SELECT
        sum(book_value) AS book_value,
        sum(accrued_income) AS accrued_income,
        sum(unrealized_gain_loss) AS unrealized_gain_loss
    FROM $positions
    LEFT SEMI JOIN $portfolios USING (portfolio_number)
    WHERE position_date = $report_date AND portfolio_number = portfolio AND most_recent_ind = 'Y'
),
both_sides (period, own_run_id, financial_field, booked, label, held) AS (
    SELECT period, run_id, financial_field, sum(balance), lower(financial_field), NULL
    FROM $own_lines
    JOIN $accounts USING (account_number)
    WHERE financial_field NOT IN ($excluded_fields)
    GROUP BY period, run_id, financial_field
    UNION ALL
    SELECT $report_date, NULL, NULL, NULL, label, held
    FROM (SELECT explode(map($measure_by_label)) AS (label, held) FROM measures)
),
compared AS (
    SELECT /*+ BROADCAST(latest) */
        financial_field,
        label,
        coalesce(booked, 0) AS booked,
        coalesce(max(held) OVER (PARTITION BY label), 0) AS held,
        count(financial_field) OVER (PARTITION BY label) AS spellings
    FROM both_sides
    JOIN $latest_runs AS latest USING (period)
    WHERE latest.period = $report_date AND (financial_field IS NULL OR own_run_id = run_id)
)
SELECT
    coalesce(financial_field, label) AS financial_field,
    booked::DECIMAL(38, 2) AS ledger_total,
    held::DECIMAL(38, 2) AS position_total,
    (abs(booked) - abs(held))::DECIMAL(38, 2) AS difference
FROM compared
WHERE financial_field IS NOT NULL OR spellings = 0
