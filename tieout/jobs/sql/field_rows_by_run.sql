-- The field comparison of every listed portfolio, as if each run were its period's only one.
WITH booked AS (
    SELECT
        period,
        run_id,
        portfolio_number,
        lower(financial_field) AS label,
        financial_field,
        sum(balance) AS net
    FROM $enriched_ledger
    WHERE period IS NOT NULL
        AND run_id IS NOT NULL
        AND portfolio_number IS NOT NULL
        AND financial_field NOT IN $excluded_fields
    GROUP BY ALL
),
held AS (
    SELECT *
    FROM (FROM $all_runs, $listed_portfolios, $reconciled_fields)
    LEFT JOIN (
        SELECT period, portfolio_number, label, sum(value) AS worth
        FROM $lot_field_values
        GROUP BY ALL
    ) USING (period, portfolio_number, label)
)
SELECT
    period,
    run_id,
    portfolio_number,
    coalesce(financial_field, label) AS financial_field,
    round(coalesce(net, 0), 2) AS ledger_total,
    round(coalesce(worth, 0), 2) AS position_total,
    round(abs(coalesce(net, 0)) - abs(coalesce(worth, 0)), 2) AS difference
FROM booked
FULL JOIN held USING (period, run_id, portfolio_number, label)
